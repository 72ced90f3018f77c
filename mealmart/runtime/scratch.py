"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the optimizer
a true size to choose join strategies from. Only folders that were made here are ever removed.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mealmart.runtime import files

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_folder_of_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_local_root: str | None = None


def set_local_root(directory: str) -> None:
    """Name the folder for single-machine sessions that do not set `spark.checkpoint.dir`."""
    global _local_root
    _local_root = directory


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root. In local mode, the default is under the warehouse directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root or files.join(
        spark.conf.get("spark.sql.warehouse.dir"), "scratch"
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named scratch directory."""
    directory = files.join(shared_root(spark), f"mealmart-{label}-{uuid.uuid4().hex}")
    files.make_folder(spark, directory)
    created_dirs = _folders_in_scope.get()
    if created_dirs is not None:
        created_dirs.append(directory)
    return directory


def materialize(
    df: DataFrame, label: str, supersedes: DataFrame | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    Args:
        supersedes: A previously materialized DataFrame to release once `df` is written.
    """
    materialized_df = _store(df, new_folder(df.sparkSession, label))
    if supersedes is not None:
        release(supersedes)
    return materialized_df


def materialize_and_clean_up(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    directory = new_folder(spark, label)
    with scope(spark):
        return _store(build(), directory)


def release(df: DataFrame) -> None:
    """Delete the files backing a result of `materialize`. No-op for any other DataFrame."""
    directory = _folder_of_table.pop(df, None)
    if directory is not None:
        _remove(df.sparkSession, directory)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `new_folder` created within the block.

    DataFrames backed by those directories must be written out or collected within the block.
    """
    created_dirs: list[str] = []
    token = _folders_in_scope.set(created_dirs)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for directory in created_dirs:
            _remove(spark, directory)


def _store(df: DataFrame, directory: str) -> DataFrame:
    path = files.join(directory, "rows")
    files.parquet_writer(df).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _folder_of_table[materialized_df] = directory
    return materialized_df


def _remove(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)
