"""Helpers for running NumPy code on batches of texts inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mealmart.runtime import files, scratch
from mealmart.session import temporary_settings

# Vectorized code needs dozens of bytes per character, so keep chunks small to bound memory use.
_CHUNK_BYTES = 256 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_udf(
    spark: SparkSession, func: Callable[[list[str]], list], return_ddl: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to chunks of texts.

    `func` must return one value per text. Null texts are passed as empty strings.
    """
    prepare_workers(spark)
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), arrow_type) for chunk in iter_text_chunks(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about `chunk_bytes`. Invalid UTF-8 is replaced."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield [
            (text or b"").decode(errors="replace")
            for text in encoded[start:end].to_pylist()
        ]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write's shuffle files are deleted as soon as it finishes."""
    return temporary_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and default to small Arrow batches.

    A batch size already set on the session is preserved. Otherwise our default is set and never
    reverted, because the DataFrames that operators return are evaluated lazily.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent.parent
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        # Keep the archive outside any scratch scope, as executors added later also fetch it.
        path = files.join(
            scratch.shared_root(spark), f"mealmart-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)
