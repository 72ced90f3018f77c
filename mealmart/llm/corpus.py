"""Schemas and helpers for the corpus tables, stored as Parquet in one folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.runtime import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        files.join(folder, f"{table}.parquet")
    )


def held_out() -> Column:
    """Return whether a document is in the fixed 25% evaluation split, never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
