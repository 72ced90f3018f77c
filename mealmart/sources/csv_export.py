"""Reader for full exports: one CSV file or directory of part files per entity, with headers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all
from mealmart.runtime import files
from mealmart.schemas import ENTITIES, Entity, as_ddl
from mealmart.sources.headers import normalize_header_names, classify_header

# An unquoted empty field is always read as null. Setting a null marker that no export uses stops
# Spark from also converting a quoted empty string ("") to null.
_UNUSED_NULL_MARKER = "\0null\0"
_UNUSED_SEPARATOR = "\x01\x02\x01"


class CsvExport:
    """A directory containing the five CSV files of an export.

    Args:
        multi_line: Allow line breaks inside quoted fields, for all entities or only those listed.
            This makes files non-splittable, so use it for exports with many part files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        multi_line: bool | Collection[str] = False,
    ):
        self.spark = spark
        self.folder = folder
        entity_names = [entity.name for entity in ENTITIES]
        self.multi_line = sorted(
            entity_names if multi_line is True else multi_line or ()
        )
        files.require_path(spark, folder, "input folder")
        for entity in ENTITIES:
            files.require_path(spark, self.path(entity), "export file")

    def path(self, entity: Entity) -> str:
        return files.join(self.folder, entity.file_name)

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows, mapping fields by position. Malformed fields become null."""
        return self.spark.read.csv(
            self.path(entity),
            schema=as_ddl(entity.columns),
            header=True,
            mode="PERMISSIVE",
            nullValue=_UNUSED_NULL_MARKER,
            multiLine=entity.name in self.multi_line,
        )

    def require_sound_headers(self) -> None:
        """Raise ValueError if any header does not match its schema. Scans the export once."""
        header_status_df = union_all(self._verdicts(entity) for entity in ENTITIES)
        if invalid_header := header_status_df.where(F.col("verdict") != "ok").first():
            raise ValueError(
                f"the header of {invalid_header.file_path} is faulty: {invalid_header.verdict}"
            )

    def identity(self) -> dict:
        """Return a fingerprint of the export that changes when any of its files is replaced."""
        fingerprints = {
            e.name: files.fingerprint_path(self.spark, self.path(e)) for e in ENTITIES
        }
        return {
            "folder": self.folder,
            "multi_line": self.multi_line,
            "files": fingerprints,
        }

    def content_digest(self, entity: Entity) -> str:
        """Return a checksum of an entity's rows, ignoring order, file layout and file timestamps.

        Sums the hashes of the raw lines, which is much cheaper than parsing them.
        """
        lines_df = self.spark.read.csv(
            self.path(entity),
            "line string",
            sep=_UNUSED_SEPARATOR,
            quote="",
            header=True,
        )
        hash_sum = lines_df.agg(
            F.sum(F.xxhash64("line").cast("decimal(28,0)"))
        ).first()[0]
        return f"{int(hash_sum or 0) % 2**64:016x}"

    def _verdicts(self, entity: Entity) -> DataFrame:
        # Within an input split, these IDs increase in line order.
        lines_df = self.spark.read.text(self.path(entity)).select(
            "value",
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
        )
        return (
            lines_df.where(F.col("file_block_start") == 0)
            .groupBy("file_path")
            .agg(F.min_by("value", "position").alias("header"))
            .withColumn("names", normalize_header_names(F.col("header")))
            .select(
                "file_path", classify_header(F.col("names"), entity).alias("verdict")
            )
        )
