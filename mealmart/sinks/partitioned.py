"""Parquet tables with partition-level appends and overwrites."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmart.runtime import files
from mealmart.sinks import parquet

_LAYOUT_FILE = "_layout.json"


class PartitionedTable:
    """A partitioned Parquet table with a metadata file recording its schema and partition column.

    The metadata file makes an empty table readable and marks table creation as complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = files.read_json_metadata(spark, files.join(path, _LAYOUT_FILE))
        if layout is None:
            raise FileNotFoundError(f"no table has been created at {path}")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromJson(layout["schema"])
        self.partition_column: str = layout["partition_column"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (
            files.read_json_metadata(spark, files.join(path, _LAYOUT_FILE)) is not None
        )

    @classmethod
    def create(
        cls, df: DataFrame, path: str, partition_column: str, rebalance: bool = True
    ) -> "PartitionedTable":
        """Create the table from `df`, overwriting any existing data.

        Args:
            rebalance: Shuffle the rows into fewer, well-sized files. Otherwise every task writes to
                every partition, which is cheaper when there are few partitions or rows are wide.
        """
        output_df = _rebalance(df, partition_column) if rebalance else df
        _overwrite_writer(output_df, partition_column, "static").parquet(path)
        layout = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_column": partition_column,
        }
        files.write_note(df.sparkSession, files.join(path, _LAYOUT_FILE), layout)
        return cls(df.sparkSession, path)

    def read(self) -> DataFrame:
        """Read the table. Call again after a write, as a DataFrame caches its file listing."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions and prune the rest. None selects the null partition."""
        column = F.col(self.partition_column)
        predicate = column.isin([value for value in values if value is not None])
        return self.read().where(
            predicate | column.isNull() if None in values else predicate
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to its partitions without modifying existing files."""
        rebalanced_df = _rebalance(df.to(self.schema), self.partition_column)
        parquet.append(rebalanced_df, self.path, self.partition_column)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in `df` using dynamic partition overwrite.

        Spark swaps the directories only after every task has finished, so `df` may be derived
        from the table itself, and a retried task can still read its input.
        """
        rebalanced_df = _rebalance(df.to(self.schema), self.partition_column)
        _overwrite_writer(rebalanced_df, self.partition_column, "dynamic").parquet(
            self.path
        )

    def write_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite a single partition with `df`, which must not read from that partition."""
        fields = [field for field in self.schema if field.name != self.partition_column]
        partition_dir = files.join(self.path, f"{self.partition_column}={value}")
        df.to(StructType(fields)).write.parquet(partition_dir, mode="overwrite")


def _rebalance(df: DataFrame, column: str) -> DataFrame:
    """Add a rebalance hint so AQE coalesces small partitions and splits large ones."""
    return df.hint("rebalance", column)


def _overwrite_writer(
    df: DataFrame, column: str, overwrite_mode: str
) -> DataFrameWriter:
    writer = files.parquet_writer(df).mode("overwrite")
    return writer.partitionBy(column).option("partitionOverwriteMode", overwrite_mode)
