"""Read CSV files from any number of drop folders as numbered text lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.operators.joins import lookup
from mealmart.runtime import files, scratch


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per line of every CSV file under `root`, with the `CSV_LINE_COLUMNS` schema.

    Large files are read as parallel splits. Each task numbers its own lines, and cumulative line
    counts give each split's offset within its file. The lines are materialized once so that their
    IDs are stable for all downstream readers.
    """
    files.require_path(spark, root, "drop folder")
    text_df = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines_df = scratch.materialize(
        text_df.select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        ),
        "lines",
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    splits_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .withColumn("last_line_no", F.sum("n_lines").over(file_window))
    )
    line_no = F.col("last_line_no") - (F.col("last_id") - F.col("line_id"))
    return lookup(lines_df, splits_df, ["file_path", "split_start"], "inner").select(
        "line_id", "file_path", line_no.alias("line_no"), "line_text"
    )
