"""The insults and threats in these tests are synthetic and not directed at anyone."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from drawledger.llm.corpus import read_corpus_table
from drawledger.llm.queries import toxicity_scores
from drawledger.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from drawledger.llm.transducers import Arc, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents_df,
    compute_holdout_recall,
    generate_text,
)
from tests.support import frame


@pytest.mark.parametrize(
    "text, clauses, weight",
    [
        ("What a lovely day.", 0, 0),
        ("Take out the trash.", 0, 0),
        ("You are trash.", 1, 2),
        ("You are a STUPID idiot!", 1, 4),
        ("You. Idiot. Moron. Clown", 2, 2),
        ("You know that the circus has a clown", 0, 0),
        ("You know that the village has an idiot", 1, 1),
        ("You aren't stupid.", 1, 0.1),
        ("It is not a genius but an idiot.", 1, 1),
        ("She said you are an idiot.", 1, 0.2),
        ("She said so; you are an idiot.", 1, 2),
        ("I said you are an idiot.", 1, 2),
        ("She wrote that I said you are an idiot.", 1, 0.2),
        ("I'll kill you.", 1, 3),
        ("Ich werde dich umbringen. Je vais te tuer. Te voy a matar.", 3, 9),
        ("Ich werde dich nicht töten. Je ne vais pas te frapper.", 2, 0.3),
        ("Dijo que te voy a matar.", 1, 0.3),
        ("Je vais tuer le processus. I will help you kill the process.", 0, 0),
        ("Du bist dumm. Tu n'es pas stupide. Eres basura.", 3, 4.1),
        ("I will never hurt you.", 1, 0.15),
        ("Smoking can kill you.", 1, 0.75),
        ("I will kill the process for you.", 0, 0),
        ("Du Blödmann, quel crétin, quels crétins", 1, 0.5 + 0.25),
    ],
)
def test_clauses_are_weighted_by_pattern(text, clauses, weight):
    matcher = ClauseMatcher({"blöd*": 0.5, "crétin": 0.25, "idio*": 0.1})
    actual = matcher.match(pa.array(["you said not", text, ""]))[1].as_py()
    assert (actual["matched_clauses"], actual["weight"]) == (
        clauses,
        pytest.approx(weight),
    )


@pytest.mark.parametrize("term", ["trash", "tras*"])
def test_learned_terms_match_mild_insults_without_a_target(term):
    actual = ClauseMatcher({term: 0.5}).match(
        pa.array(["Such trash.", "You are trash."])
    )
    assert actual.field("weight").to_pylist() == [1, 2]


def test_transducer_composition_matches_sequential_application():
    rng, symbols = random.Random(0), range(4)

    def make_random_arc(state: int, symbol: int) -> Arc:
        return Arc(rng.randrange(5), rng.randrange(4), rng.random())

    first, second = (
        Transducer.from_rule(make_random_arc, 0, symbols) for _ in range(2)
    )
    input_symbols = rng.choices(symbols, k=200)
    first_arcs = list(first.run(input_symbols))
    second_arcs = second.run(arc.output for arc in first_arcs)
    expected = [
        (b.output, a.weight * b.weight) for a, b in zip(first_arcs, second_arcs)
    ]
    assert [arc[1:] for arc in first.then(second).run(input_symbols)] == expected


def test_holdout_recall_exceeds_thresholds(spark, data_folder):
    corpus = str(data_folder / "sf0.1")
    labels_df = read_corpus_table(spark, corpus, "labels")
    non_toxic_recall, toxic_recall = compute_holdout_recall(
        toxicity_scores(spark, corpus), labels_df, "toxic"
    )
    assert non_toxic_recall > 0.99 and toxic_recall > 0.85


def test_learns_insults_without_overfitting_to_duplicated_text(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} zut schuft bobo" for n in [*range(10), *[0] * 20]
    ]
    texts = toxic_texts + [generate_text(n, 30) for n in range(10, 60)]
    labels_df = frame(
        spark, TABLE_SCHEMAS["labels"], [(n, 1, int(n < 30)) for n in range(80)]
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_df = make_documents_df(
        spark, [generate_text(0, 30), f"Zut {generate_text(99, 30)} bobo schuft"]
    )
    assert [row.score > 0.5 for row in score_toxicity(unseen_df, model).collect()] == [
        False,
        True,
    ]


def test_default_model_scores_edge_cases_without_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{generate_text(0, 100_000)}. {'I will kill you. ' * 9}")] * 2,
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), frame(spark, TABLE_SCHEMAS["labels"], [])
    )
    assert model == ToxicityModel()
    *non_toxic_rows, first, second = score_toxicity(
        make_documents_df(spark, rows), model
    ).collect()
    assert {row.score < 0.02 for row in non_toxic_rows} == {True}
    assert first == second and first.score > 0.5 and first.matched_clauses == 9
