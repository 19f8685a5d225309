"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from drawledger.llm.pii import PII_TYPES, default_tagger, detect_pii, mask_pii
from drawledger.llm.pii_examples import generate_synthetic_examples
from drawledger.llm.pii_patterns import Span, find_pattern_spans
from drawledger.llm.queries import personal_data
from drawledger.llm.semi_crf import viterbi_decode, fit_tagger, compute_marginals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_é @.+-(0",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+1 555",
]


def is_valid_match(pii_type: str, matched_text: str) -> bool:
    digits = re.sub("[^0-9]", "", matched_text)
    luhn_sum = sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if pii_type == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def enumerate_segmentations(
    size: int, max_length: int, num_labels: int, start: int = 0
):
    if start == size:
        yield []
    for end in range(start + 1, min(start + max_length, size) + 1):
        for rest in enumerate_segmentations(size, max_length, num_labels, end):
            yield from ([(start, end, label), *rest] for label in range(num_labels))


def score_segmentation(
    path: list, scores: np.ndarray, transitions: np.ndarray
) -> float:
    label_pairs = pairwise([0, *(label for _, _, label in path)])
    emission_score = sum(
        scores[start, end - start - 1, 0, label] for start, end, label in path
    )
    return emission_score + sum(transitions[pair] for pair in label_pairs)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    matches = [
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    assert find_pattern_spans(text) == [
        (pii_type, *m.span())
        for pii_type, m in matches
        if is_valid_match(pii_type, m[0])
    ]


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 1, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(enumerate_segmentations(5, 3, 3))
    weights = np.exp([score_segmentation(path, scores, transitions) for path in paths])
    segment_marginals = np.zeros_like(scores)
    transition_marginals = np.zeros_like(transitions)
    for path, probability in zip(paths, weights / weights.sum()):
        for (_, _, prev_label), (start, end, label) in pairwise([(0, 0, 0), *path]):
            segment_marginals[start, end - start - 1, 0, label] += probability
            transition_marginals[prev_label, label] += probability
    actual = compute_marginals(scores, transitions)
    assert actual[0] == pytest.approx(segment_marginals) and actual[1] == pytest.approx(
        transition_marginals
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_segmentation(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 3, 1, 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))
    scores[..., 0] = 0
    paths = list(enumerate_segmentations(5, 3, 3))
    best_path = max(
        paths, key=lambda path: score_segmentation(path, scores, transitions)
    )
    entities = {
        (e, s, k - 1, scores[s, e - s - 1, 0, k])
        for path in paths
        for s, e, k in path
        if k
    }
    actual = viterbi_decode(list(entities), transitions[1:, 1:])
    assert [(start, end, label + 1) for end, start, label, _ in actual] == [
        s for s in best_path if s[2]
    ]


def test_tagger_is_accurate_on_unseen_examples():
    examples = list(generate_synthetic_examples(600, seed=1))
    num_correct = sum(default_tagger().tag(text) == spans for text, spans in examples)
    assert num_correct / len(examples) > 0.96


def test_fit_tagger_rejects_non_candidate_span():
    with pytest.raises(ValueError, match="not a candidate"):
        fit_tagger([("no anchor here", [Span("email", 0, 2)])], PII_TYPES)


def test_masking_changes_only_pii(spark):
    non_pii_texts = [
        "Version 4.0.1 came out on 2020-01-02 at 10:30 and costs 1,299.99.",
        f"See commit {'9fa3' * 10}, ISBN 978-3-16-148410-0 or order 1234567890.",
        *EDGE_CASE_TEXTS,
    ]
    masking_cases = {
        "😀 Ask jo [at] example [dot] org, or jo@example.org.": "😀 Ask [EMAIL], or [EMAIL].",
        "Call (212) 555-0100 or +44 20 7946 0000!": "Call [PHONE] or [PHONE]!",
        "paid 4111111111111112 4111111111111111 twice": "paid [CARD] [CARD] twice",
        f'from 192.0.2.7 with token = "{"9fa3" * 10}"': 'from [IP] with token = "[SECRET]"',
        "her number is 078-05-1120.": "her number is [SSN].",
        "root@192.0.2.7 said": "[EMAIL] said",
    }
    docs_df = make_documents_df(spark, [*non_pii_texts, *masking_cases]).withColumn(
        "n_chars", lit(-1)
    )
    actual = mask_pii(docs_df.union(docs_df))
    expected = [(text, -1) for text in non_pii_texts] + [
        (text, len(text)) for text in masking_cases.values()
    ]
    assert actual.dtypes == docs_df.dtypes
    assert to_multiset(actual, "text", "n_chars") == to_multiset(expected * 2)


def test_detects_pii_at_end_of_very_long_texts(spark):
    prefixes = ["a" * 10**6, "7" * 10**6, "x 12 " * 20_000, generate_text(0, 100_000)]
    detected_df = detect_pii(
        make_documents_df(spark, [f"{prefix} or jo@example.org" for prefix in prefixes])
    )
    last_spans = [tuple(row.spans[-1]) for row in sorted(detected_df.collect())]
    assert last_spans == [
        ("email", len(prefix) + 4, len(prefix) + 18, True) for prefix in prefixes
    ]


def test_counts_and_digest_use_regex_matches_and_spans_include_all_detections(
    spark, tmp_path
):
    text = "é 1.2.3.4@example.org 1.2.3.256 then 212-555-0100"
    corpus = write_corpus(tmp_path, documents=[(1, text), (2, None)])
    first, second = sorted(personal_data(spark, corpus).collect())
    assert first[:6] == (
        1,
        1,
        1,
        0,
        0,
        hashlib.sha256(b"email:2:21,ip:2:9").hexdigest(),
    )
    assert first.spans.startswith("email:2:21,ip:2:9,") and first.spans.endswith(
        ",phone:37:49"
    )
    assert second == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
