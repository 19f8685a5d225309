from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from drawledger.cli import main
from drawledger.llm.__main__ import COMMANDS
from drawledger.llm.corpus import read_corpus_table
from drawledger.workspace import stage_to_parquet
from tests.llm.support import apply_random_edits, with_conflicting_columns, write_corpus


def test_each_stage_removes_its_injected_bad_data(spark, warehouse, tmp_path):
    def read_rows(name: str) -> list[tuple]:
        rows = pq.read_table(f"{warehouse}/{name}.parquet").to_pylist()
        return [tuple(row.values()) for row in rows]

    texts = read_rows("documents")
    labels = read_rows("labels")
    benchmark = read_rows("benchmark")
    quality_words = " ".join(
        dict.fromkeys(texts[n][1] for n, quality, _ in labels[:60] if quality)
    ).split()
    clean = [
        " ".join(filter(str.isalpha, quality_words[start::4][:300]))
        for start in range(4)
    ]
    # The email address is synthetic.
    texts_by_id = {
        **{1: clean[0], 2: clean[1], 3: f"{clean[2]} jo@example.org"},
        **{4: "BUY!! NOW!! " * 99, 5: None, 6: ""},
        **{
            7: clean[0],
            8: apply_random_edits(clean[1], 3),
            9: f"{clean[3]} {benchmark[0][1]}",
        },
    }
    rows = [(n, text, None, None, len(text or "")) for n, text in texts_by_id.items()]
    corpus = write_corpus(tmp_path, documents=rows + rows[:1])
    docs_df = with_conflicting_columns(read_corpus_table(spark, corpus, "documents"))
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_to_parquet(stage(spark, docs_df, warehouse), name)
        rows_by_stage[name] = sorted(docs_df.collect())
    assert {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "quality": [1, 1, 2, 3, 7, 8, 9],
        "near_duplicates": [1, 2, 3, 9],
        "decontamination": [1, 2, 3],
        "personal_data": [1, 2, 3],
        "packing": [1, 2, 3],
    }
    assert [row.text for row in rows_by_stage["personal_data"]] == [
        *clean[:2],
        f"{clean[2]} [EMAIL]",
    ]


def test_operator_runs_from_cli(spark, warehouse, target):
    main(
        f"document-fingerprints --corpus {warehouse} --save-to {target}".split(),
        spark,
        COMMANDS,
    )
    assert (
        spark.read.parquet(target).count()
        == read_corpus_table(spark, warehouse, "documents").count()
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, *COMMANDS])
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
