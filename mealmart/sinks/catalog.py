"""Warehouse target backed by Parquet tables in the Spark catalog. Requires no database server."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mealmart.runtime import files, scratch, threads
from mealmart.schemas import as_ddl
from mealmart.sinks.declared import DeclaredTable
from mealmart.sinks.target import Receipt, Target
from mealmart.sinks.totals import Totals, measure

_COMMIT_MARKERS_DIR = "_finished"
_CURRENT_POINTER_FILE = "_current.json"
_COPY_DIRS = ("copy-0", "copy-1")


class CatalogTarget(Target):
    """Load the declared tables into a catalog database, creating it if it does not exist.

    Append-mode tables have one partition per load. A load overwrites any earlier attempt, and its
    partition is registered only on commit. Overwrite-mode tables alternate between two directories
    and switch location only on commit. Commits are also recorded alongside the data files, so a
    session that starts with an empty catalog can recover the previous state.

    Args:
        location: Storage path for a new database; defaults to the session's warehouse directory.
        holds_lists: If False, store arrays as strings for readers that have no array type.
    """

    concurrency = threads.DEFAULT_CONCURRENCY

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        holds_lists: bool = True,
    ):
        self.spark = spark
        self.database = database
        self.holds_lists = holds_lists
        location_clause = (
            f"LOCATION {_quote_literal(files.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
        )
        database_info = spark.sql(f"DESCRIBE DATABASE {_quote_identifier(database)}")
        self.location: str = dict(database_info.collect())["Location"]

    @classmethod
    @contextmanager
    def on_trial(
        cls, spark: SparkSession, holds_lists: bool = True
    ) -> Iterator["CatalogTarget"]:
        """Yield a target backed by an empty temporary database in scratch, dropped on exit."""
        location = scratch.new_folder(spark, "warehouse")
        target = cls(
            spark, f"mealmart_{location.rsplit('-', 1)[-1]}", location, holds_lists
        )
        try:
            yield target
        finally:
            spark.sql(f"DROP DATABASE {_quote_identifier(target.database)} CASCADE")

    def name_of(self, table: DeclaredTable) -> str:
        return f"{_quote_identifier(self.database)}.{table.name}"

    def create(self, table: DeclaredTable) -> None:
        name = self.name_of(table)
        data_dir = self._path(table)
        if self.spark.catalog.tableExists(name):
            return
        if table.load_mode == "overwrite":
            pointer = files.read_json_metadata(
                self.spark, self._path(table, _CURRENT_POINTER_FILE)
            )
            data_dir = self._path(table, pointer["copy"] if pointer else _COPY_DIRS[0])
        files.make_folder(self.spark, data_dir)
        column_types = dict(self.declaration(table).columns)
        column_types.update(
            {column: f"varchar({limit})" for column, limit in table.max_lengths.items()}
        )
        clauses = [f"CREATE TABLE {name} ({as_ddl(column_types)}) USING parquet"]
        if table.load_mode == "append":
            clauses.append("PARTITIONED BY (load_id string)")
        if table.primary_key:
            clauses.append(f"TBLPROPERTIES ('primary_key' = '{table.primary_key}')")
        self.spark.sql(" ".join([*clauses, f"LOCATION {_quote_literal(data_dir)}"]))
        if committed_loads := self.receipts(table):
            self._add_partitions(table, committed_loads)

    def read(self, table: DeclaredTable) -> DataFrame:
        return self.spark.table(self.name_of(table)).select(*table.columns)

    def send(self, table: DeclaredTable, df: DataFrame, load_id: str) -> None:
        files.parquet_writer(df).parquet(
            self._load_folder(table, load_id), mode="overwrite"
        )

    def sent_totals(self, table: DeclaredTable, load_id: str) -> Totals:
        reader = self.spark.read.schema(as_ddl(self.declaration(table).columns))
        return measure(
            reader.parquet(self._load_folder(table, load_id)), table.amount_column
        )

    def kept_totals(self, table: DeclaredTable, load_id: str) -> Totals:
        """Return a committed load's totals from its staging directory, which is now its partition."""
        return self.sent_totals(table, load_id)

    def finish(self, table: DeclaredTable, load_id: str, receipt: Receipt) -> None:
        if table.load_mode == "append":
            self._add_partitions(table, [load_id])
            marker_path = self._path(
                table, _COMMIT_MARKERS_DIR, files.sanitize_name(load_id)
            )
            files.write_note(
                self.spark, marker_path, {"load_id": load_id, "totals": receipt}
            )
        else:
            data_dir = self._load_folder(table, load_id)
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} SET LOCATION {_quote_literal(data_dir)}"
            )
            pointer = {"copy": data_dir.rsplit("/", 1)[-1]}
            files.write_note(
                self.spark, self._path(table, _CURRENT_POINTER_FILE), pointer
            )

    def receipts(self, table: DeclaredTable) -> dict[str, Receipt]:
        marker_names = files.list_names(
            self.spark, self._path(table, _COMMIT_MARKERS_DIR)
        )
        markers = (
            files.read_json_metadata(
                self.spark, self._path(table, _COMMIT_MARKERS_DIR, name)
            )
            for name in marker_names
        )
        return {
            marker["load_id"]: Receipt(*map(Totals._make, marker["totals"]))
            for marker in markers
            if marker
        }

    def _add_partitions(self, table: DeclaredTable, load_ids: Iterable[str]) -> None:
        partitions = " ".join(
            f"PARTITION (load_id = '{files.sanitize_name(load_id)}') "
            f"LOCATION {_quote_literal(self._load_folder(table, load_id))}"
            for load_id in load_ids
        )
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partitions}"
        )

    def _load_folder(self, table: DeclaredTable, load_id: str) -> str:
        """Return a load's output path: its partition (append) or the inactive copy (overwrite)."""
        if table.load_mode == "append":
            return self._path(table, f"load_id={files.sanitize_name(load_id)}")
        table_info = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name_of(table)}"
        ).collect()
        active_location = {row.col_name: row.data_type for row in table_info}[
            "Location"
        ].rstrip("/")
        return self._path(
            table,
            next(
                copy_dir
                for copy_dir in _COPY_DIRS
                if not active_location.endswith(copy_dir)
            ),
        )

    def _path(self, table: DeclaredTable, *parts: str) -> str:
        return files.join(self.location, table.name, *parts)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
