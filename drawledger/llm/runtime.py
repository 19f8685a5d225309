"""Helpers for running vectorized Arrow UDFs on text batches in Spark's Python workers."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable
from importlib import resources

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from drawledger.storage import Folder
from drawledger.workspace import make_scratch_path

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size if it is not configured.

    A text batch needs about 30 times its size in arrays, so the batch size bounds worker memory.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    context = spark.sparkContext
    if context not in _prepared_contexts:
        folder = Folder(spark, make_scratch_path(spark, "code"))
        name = f"drawledger-{uuid.uuid4().hex}.zip"
        folder.publish_file(name, _zip_package())
        context.addPyFile(f"{folder.uri()}/{name}")
        _prepared_contexts.add(context)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [("drawledger", resources.files("drawledger"))]
        while folders:
            path, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that produces one ``return_type`` value per text.

    ``batch_fn`` must be pure. The UDF is marked nondeterministic only so that the optimizer doesn't
    inline it into every filter and projection that uses its result.
    """
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return batch_fn(texts.cast(pa.string()))

    return arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def build_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
