"""Writers for plain Parquet directories."""

import secrets

from pyspark.sql import DataFrame

from mealmart.runtime import files, scratch


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame that reads the written files.

    This truncates the lineage, so all downstream steps see the same rows without recomputing
    them.
    """
    files.parquet_writer(rows).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append(rows: DataFrame, path: str, partition_column: str | None = None) -> None:
    """Append `rows` to `path` as new files.

    A killed write leaves completed task output in a staging directory, which the next write with
    the same attempt ID would commit as its own. Each write therefore uses a random attempt ID.
    """
    attempt_id = secrets.randbits(31)
    writer = files.parquet_writer(rows).option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.parquet(path, mode="append", partitionBy=partition_column)


def store_in_scratch(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` under a new scratch directory and read them back."""
    return store(
        rows, files.join(scratch.new_folder(rows.sparkSession, "output"), path)
    )
