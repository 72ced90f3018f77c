"""End-to-end pipeline that runs the transform followed by the load."""

import datetime

from pyspark.sql import SparkSession

from mealmart.plans import tables
from mealmart.plans.load import TableLoad, run_load
from mealmart.plans.transform import run_transform
from mealmart.runtime.threads import map_concurrently
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT
from mealmart.sinks import declared
from mealmart.sinks.target import Target
from mealmart.sources.csv_export import CsvExport

# The source entities that determine which rows each append-mode table contains.
_SOURCE_ENTITIES_BY_TABLE = {
    declared.COMPLETE_MASTER: (ORDERS,),
    declared.ORDERS_USERS_MASTER: (ORDERS,),
    declared.MENU_MASTER: (MENU, FOOD, RESTAURANT),
}


def transform_and_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: datetime.date,
    target: Target,
    **transform_options: object,
) -> list[TableLoad]:
    """Build all fifteen output tables from a CSV export and load all ten warehouse tables.

    `transform_options` are passed to `run_transform`. With resume=True, a run interrupted in either
    phase continues where it stopped. Each master table's load ID is derived from the content of its
    own source CSV rows, so appends are idempotent: the same orders are loaded once, regardless of
    rebuilds or changes to the other files.
    """
    derived = tables.MASTERS + tables.SUMMARIES + tables.ANALYSES
    run_transform(
        spark, input_dir, output_dir, run_date, derived=derived, **transform_options
    )
    return run_load(
        spark, output_dir, target, load_id=delivery_names(CsvExport(spark, input_dir))
    )


def delivery_names(export: CsvExport) -> dict[declared.DeclaredTable, str]:
    """Return a load ID for each append-mode table, built from its sources' content digests."""
    entities = list(
        {entity for sources in _SOURCE_ENTITIES_BY_TABLE.values() for entity in sources}
    )
    digests = dict(
        zip(entities, map_concurrently(export.spark, export.content_digest, entities))
    )
    return {
        table: "-".join(map(digests.get, sources))
        for table, sources in _SOURCE_ENTITIES_BY_TABLE.items()
    }
