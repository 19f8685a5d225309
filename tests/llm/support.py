"""Synthetic text and reference implementations of the operators for the corpus tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, frame

DOCUMENTS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "Ünï—ÇODE «汉字» 😀 İ ß",
    "a\x00b\x1cc\x85d\xa0e",
    "é J̌",
    "it's <|endoftext|> DON'T, a.b",
    "y" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score spans matches leaks pieces sketch row_key document masked found key length node root "
    "digest label payload record piece"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, num_edits: int, seed: int = 0) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{i}"], [words[pos], "extra"]]
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a DataFrame from texts (IDs from 0) or (id, text) pairs, plus conflicting columns."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def make_shingles(text: str | None, shingle_size: int = 5) -> list[tuple]:
    words = tokenize_words(text)
    num_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    return [tuple(words[i : i + shingle_size]) for i in range(num_shingles)]


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def compute_holdout_recall(
    scores: DataFrame, labels: DataFrame, label_col: str
) -> tuple[float, float]:
    """Return the recall for label 0 and label 1 on the held-out documents."""
    recall = avg((col("predicted") == col(label_col)).cast("int"))
    holdout_df = scores.filter("held_out").join(labels, "doc_id")
    recall_by_label = dict(holdout_df.groupBy(label_col).agg(recall).collect())
    return recall_by_label[0], recall_by_label[1]
