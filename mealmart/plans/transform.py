"""Transform a CSV export into cleaned tables, master tables and summaries.

Each CSV file is parsed once. Downstream tables are built from stored Parquet, so all stages see
the same deduplicated rows, and losing an executor reruns at most one table's tasks.
Unless the input is small, tables are bucketed by their downstream join key.
"""

import datetime
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from mealmart.incremental.erasure import respecting_requests
from mealmart.operators import buckets, cleaning
from mealmart.operators.partitioning import repartition_if_needed
from mealmart.plans import tables
from mealmart.plans.output import OutputFolder
from mealmart.plans.tables import DerivedTable, cleaned_path
from mealmart.quality import keys, preview
from mealmart.runtime import scratch
from mealmart.runtime.threads import map_concurrently
from mealmart.schemas import ENTITIES, MENU, ORDERS, USERS, Entity
from mealmart.sources.csv_export import CsvExport
from mealmart.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def run_transform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: datetime.date,
    *,
    derived: Sequence[DerivedTable] = tables.MASTERS + tables.SUMMARIES,
    resume: bool = False,
    multi_line: bool | Collection[str] = False,
    withhold: Collection[str] = (),
) -> OutputFolder:
    """Run all three stages. The output folder is created if needed; the input must be complete.

    Args:
        run_date: The default for missing order dates.
        derived: The tables to build after stage one.
        resume: Reuse tables completed by an interrupted run with the same input and settings.
        multi_line: Allow line breaks inside quoted CSV fields, in all files or the named ones.
        withhold: Columns to drop before writing, such as password. Must not be needed downstream.
    """
    export = CsvExport(spark, input_dir, multi_line)
    run_metadata = {
        "export": export.identity(),
        "run_date": str(run_date),
        "withhold": sorted(withhold),
    }
    output = OutputFolder(spark, output_dir, run_metadata, resume)
    clean_export(export, output, run_date, withhold)
    if "built" in output.outcomes.values():
        log_profile(output)
    build_tables(output, derived)
    return output


def transform_snapshot(
    spark: SparkSession, data_dir: str, derived: Sequence[DerivedTable] = ()
) -> OutputFolder:
    """Build stage one and the `derived` tables from a Parquet snapshot in a new scratch folder."""
    snapshot = Snapshot(spark, data_dir)
    output = OutputFolder(spark, scratch.new_folder(spark, "output"))
    clean_export(snapshot, output, snapshot.run_date)
    build_tables(output, derived)
    return output


def clean_export(
    export: CsvExport | Snapshot,
    output: OutputFolder,
    run_date: datetime.date,
    withhold: Collection[str] = (),
) -> None:
    """Run stage one: write the five cleaned tables, applying the folder's erasure requests."""

    def clean_entity(entity: Entity) -> DataFrame:
        # Keyed tables need no repartitioning because deduplication already shuffles them.
        raw_df = (
            export.raw(entity)
            if entity.key
            else repartition_if_needed(export.raw(entity), "serial_no")
        )
        cleaned_df = cleaning.clean(raw_df, entity, run_date).drop(*withhold)
        return (
            respecting_requests(output, cleaned_df) if entity is USERS else cleaned_df
        )

    def write_entity(entity: Entity) -> None:
        path = cleaned_path(entity)
        output.ensure(
            path, lambda: clean_entity(entity), tables.layout(path, output.n_buckets)
        )

    output.n_buckets = buckets.estimate_bucket_count(map(export.raw, ENTITIES))
    with buckets.limit_partition_sizes(output.spark):
        map_concurrently(output.spark, write_entity, ENTITIES)


def build_tables(output: OutputFolder, derived: Sequence[DerivedTable]) -> None:
    """Write stage two and three tables in dependency order, concurrently where possible."""

    def build_table(table: DerivedTable) -> None:
        bucket_spec = tables.layout(table.path, output.n_buckets)
        output.ensure(
            table.path,
            lambda: table.build(*map(output.read, table.inputs)),
            bucket_spec,
        )

    pending = {table.path: table for table in derived}
    while pending:
        ready = [
            table
            for table in pending.values()
            if pending.keys().isdisjoint(table.inputs)
        ]
        if not ready:
            raise ValueError(f"these tables depend on each other: {sorted(pending)}")
        map_concurrently(output.spark, build_table, ready)
        pending = {path: table for path, table in pending.items() if table not in ready}


def read_cleaned_tables(output: OutputFolder) -> dict[Entity, DataFrame]:
    return {entity: output.read(cleaned_path(entity)) for entity in ENTITIES}


def log_profile(output: OutputFolder) -> None:
    """Log cleaned table row counts and join key statistics, plus a preview at debug level."""
    cleaned_dfs = read_cleaned_tables(output)
    for profile in keys.profile_join_keys(cleaned_dfs).collect():
        log.info(
            "%s.%s: %d rows, %d null, %d distinct, at most %d rows per key", *profile
        )
    if log.isEnabledFor(logging.DEBUG):
        for row in preview.preview_rows(
            cleaned_dfs[MENU], cleaned_dfs[ORDERS]
        ).collect():
            log.debug("%s", row)
