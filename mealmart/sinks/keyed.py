"""Keyed upserts and deletes on plain Parquet, using merge-on-read.

A table consists of a base snapshot and the change sets written since. The latest change set that
contains a key determines that key's rows, so the cost of a merge depends on its input rather than
on the table size. Periodic compaction writes a new snapshot, alternating between two directories:

    copy-0/key_bucket=7/           the base snapshot, bucketed by key hash
    copy-0/_changes/change_set=1/  the upserts and tombstones of the first merge
    copy-1/                        the previous snapshot, until the next compaction overwrites it

A snapshot or change set is committed only once its version file is written, and live data is never
rewritten. Writes are therefore atomic, even if a job fails partway through.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmart.functions.measures import fill_null
from mealmart.operators.frames import unique_column_name
from mealmart.operators.joins import equi_join, is_broadcastable, lookup
from mealmart.operators.partitioning import scanned_bytes
from mealmart.runtime import files, scratch

_VERSION_FILE = "_version.json"
_CHANGES_DIR = "_changes"
_CHANGE_SET_COLUMN = "change_set"
_IS_DELETION_COLUMN = "is_deletion"
_BUCKET_COLUMN = "key_bucket"
# Approximate input size per snapshot bucket. The derived bucket count is capped at _MAX_BUCKETS.
_BUCKET_BYTES = 128 * 1024 * 1024
_MAX_BUCKETS = 8192


@dataclass(frozen=True)
class _TableVersion:
    """Table metadata as of one commit."""

    key: list[str]
    schema: dict
    max_change_sets: int
    n_buckets: int
    copy_no: int = 0
    change_sets: int = 0
    last_batch: int = -1


class KeyedTable:
    """A merge-on-read table with null-safe key matching. A key may have multiple rows.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.key = self._version().key

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return _read_latest_version(spark, path) is not None

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        key: Sequence[str],
        max_change_sets: int = 32,
        min_buckets: int = 1,
    ) -> "KeyedTable":
        """Create a table from `df` that is compacted after every `max_change_sets` merges."""
        if cls.exists(df.sparkSession, path):
            raise FileExistsError(f"{path} already holds a table")
        schema = df.schema.toNullable().jsonValue()
        _commit_snapshot(
            df, path, _TableVersion(list(key), schema, max_change_sets, min_buckets)
        )
        return cls(df.sparkSession, path)

    @property
    def last_batch(self) -> int:
        """The ID of the last batch committed by `accumulate`, or -1 if there is none."""
        return self._version().last_batch

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys_df`. Call again after a write.

        The snapshot scan is pruned to the buckets that contain the requested keys.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys_df is None else self._match(df, keys_df, "left_semi")

        version = self._version()
        schema = StructType.fromJson(version.schema)
        folder = _snapshot_folder(self.path, version.copy_no)
        snapshot_df = self.spark.read.schema(
            StructType([*schema]).add(_BUCKET_COLUMN, "long")
        ).parquet(folder)
        if keys_df is not None and version.n_buckets > 1:
            bucket_rows = keys_df.select(_bucket_id(version)).distinct().collect()
            snapshot_df = snapshot_df.where(
                F.col(_BUCKET_COLUMN).isin([bucket for (bucket,) in bucket_rows])
            )
        base_df = filter_by_keys(snapshot_df.drop(_BUCKET_COLUMN))
        if version.change_sets == 0:
            return base_df

        reader = self.spark.read.schema(
            _change_schema(version).add(_CHANGE_SET_COLUMN, "integer")
        )
        change_paths = [
            _change_set_folder(folder, i + 1) for i in range(version.change_sets)
        ]
        changes_df = filter_by_keys(
            reader.option("basePath", files.join(folder, _CHANGES_DIR)).parquet(
                *change_paths
            )
        )
        latest_df = self._newest(changes_df) if version.change_sets > 1 else changes_df
        if keys_df is None and not is_broadcastable(changes_df.select(*self.key)):
            unchanged_df = self._unchanged(snapshot_df, changes_df).drop(_BUCKET_COLUMN)
        else:
            unchanged_df = self._match(base_df, changes_df, "left_anti")
        return unchanged_df.unionByName(
            latest_df.where(~F.col(_IS_DELETION_COLUMN)).select(*schema.names)
        )

    def merge(self, upserts_df: DataFrame, delete: DataFrame | None = None) -> None:
        """Replace all rows for the keys in `upserts_df` and delete keys found only in `delete`."""
        self._add_change_set(self._version(), upserts_df, delete)

    def accumulate(
        self,
        batch_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine a batch with the existing rows for its keys, skipping committed batch IDs.

        `combine` receives the union of those existing rows and `batch_df`, with the columns of
        `batch_df`, and returns the replacement rows.
        """
        version = self._version()
        if batch_id <= version.last_batch:
            return
        with scratch.scope(self.spark):
            batch_df = scratch.materialize(batch_df, "additions")
            existing_df = self.read(batch_df).select(*batch_df.columns)
            combined_df = combine(batch_df.unionByName(existing_df))
            self._add_change_set(replace(version, last_batch=batch_id), combined_df)

    def compact(self) -> None:
        """Compact all change sets into a new snapshot, so reads become a plain scan again."""
        version = self._version()
        next_version = replace(version, copy_no=version.copy_no + 1, change_sets=0)
        _commit_snapshot(self.read(), self.path, next_version)

    def _add_change_set(
        self,
        version: _TableVersion,
        upserts_df: DataFrame,
        delete: DataFrame | None = None,
    ) -> None:
        changes_df = upserts_df.withColumn(_IS_DELETION_COLUMN, F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(
                *self.key, F.lit(True).alias(_IS_DELETION_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = replace(version, change_sets=version.change_sets + 1)
        folder = _change_set_folder(
            _snapshot_folder(self.path, version.copy_no), version.change_sets
        )
        _commit(changes_df.to(_change_schema(version)), folder, version)
        if version.change_sets >= version.max_change_sets:
            self.compact()

    def _unchanged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the snapshot rows whose keys do not appear in `changes_df`.

        Only the keys are shuffled by key. The wide rows are joined to a deletion bitmask per block
        of 64 rows, which avoids a sort and preserves the row locality that helps compression.
        """
        file_col, block_col, bit_col, mask_col = (
            unique_column_name(n, snapshot_df)
            for n in ("_file", "_run", "_bit", "_gone")
        )
        metadata = snapshot_df.metadataColumn("_metadata")
        row_index = metadata["row_index"]
        indexed_df = snapshot_df.withColumns(
            {
                file_col: F.xxhash64(metadata["file_path"]),
                block_col: F.shiftright(row_index, 6),
                bit_col: F.call_function(
                    "shiftleft", F.lit(1).cast("long"), (row_index % 64).cast("int")
                ),
            }
        )
        superseded_df = self._match(
            indexed_df.select(*self.key, file_col, block_col, bit_col),
            changes_df,
            "left_semi",
        )
        masks_df = superseded_df.groupBy(file_col, block_col).agg(
            F.bit_or(bit_col).alias(mask_col)
        )
        joined_df = equi_join(
            indexed_df, masks_df.hint("shuffle_hash"), [file_col, block_col]
        )
        return joined_df.where(
            fill_null(mask_col, 0).bitwiseAND(F.col(bit_col)) == 0
        ).select(*snapshot_df.columns)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_sets_df = changes_df.groupBy(*self.key).agg(
            F.max(_CHANGE_SET_COLUMN).alias(_CHANGE_SET_COLUMN)
        )
        return lookup(
            changes_df,
            latest_sets_df,
            [*self.key, _CHANGE_SET_COLUMN],
            "left_semi",
            match_nulls=True,
        )

    def _match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return lookup(df, keys_df.select(*self.key), self.key, how, match_nulls=True)

    def _version(self) -> _TableVersion:
        version = _read_latest_version(self.spark, self.path)
        if version is None:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        return version


def _snapshot_folder(path: str, snapshot_id: int) -> str:
    return files.join(path, f"copy-{snapshot_id % 2}")


def _change_set_folder(snapshot_dir: str, change_set_id: int) -> str:
    """Return a change set's directory. ID 0 refers to the snapshot itself."""
    return (
        files.join(snapshot_dir, _CHANGES_DIR, f"{_CHANGE_SET_COLUMN}={change_set_id}")
        if change_set_id
        else snapshot_dir
    )


def _change_schema(version: _TableVersion) -> StructType:
    return StructType.fromJson(version.schema).add(_IS_DELETION_COLUMN, "boolean")


def _bucket_id(version: _TableVersion) -> Column:
    schema = StructType.fromJson(version.schema)
    key_columns = (F.col(name).cast(schema[name].dataType) for name in version.key)
    return F.pmod(F.xxhash64(*key_columns), F.lit(version.n_buckets))


def _commit_snapshot(df: DataFrame, path: str, version: _TableVersion) -> None:
    """Write a full snapshot, increasing the bucket count if the table has grown."""
    target_buckets = min(scanned_bytes(df) // _BUCKET_BYTES, _MAX_BUCKETS)
    version = replace(version, n_buckets=max(version.n_buckets, target_buckets))
    folder = _snapshot_folder(path, version.copy_no)
    if version.n_buckets == 1:
        _commit(df, folder, version)
    else:
        bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket_id(version)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        _commit(bucketed_df, folder, version, _BUCKET_COLUMN)


def _commit(
    df: DataFrame,
    folder: str,
    version: _TableVersion,
    partition_column: str | None = None,
) -> None:
    writer = files.parquet_writer(df).option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=partition_column)
    files.write_note(
        df.sparkSession, files.join(folder, _VERSION_FILE), asdict(version)
    )


def _read_latest_version(spark: SparkSession, path: str) -> _TableVersion | None:
    metadata_entries = []
    for snapshot_dir in (_snapshot_folder(path, 0), _snapshot_folder(path, 1)):
        last_id = len(files.list_names(spark, files.join(snapshot_dir, _CHANGES_DIR)))
        # Only the most recent write can be uncommitted.
        for change_set_id in {last_id, max(last_id - 1, 0)}:
            metadata_entries.append(
                files.read_json_metadata(
                    spark,
                    files.join(
                        _change_set_folder(snapshot_dir, change_set_id), _VERSION_FILE
                    ),
                )
            )
    versions = [
        _TableVersion(**metadata)
        for metadata in metadata_entries
        if metadata is not None
    ]
    return max(
        versions,
        key=lambda version: (version.copy_no, version.change_sets),
        default=None,
    )
