"""Ingest CSV files from multiple drop folders, quarantining invalid files and lines.

The transform reads an export permissively, so misaligned columns or a malformed line silently
produce wrong values. Intake quarantines such records instead, each with a rejection reason.
"""

import datetime
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import cleaning, masters
from mealmart.operators.frames import union_all
from mealmart.plans import tables
from mealmart.runtime import files
from mealmart.runtime.threads import run_concurrently
from mealmart.schemas import ENTITIES, ORDERS, RESTAURANT, USERS, Entity
from mealmart.sinks.parquet import store
from mealmart.sources import csv_lines


class IntakeResult(NamedTuple):
    """Rejected and accepted records. Every record appears in exactly one of the two."""

    refused: DataFrame
    accepted: dict[Entity, DataFrame]


def run_intake(lines: DataFrame, output_dir: str) -> IntakeResult:
    """Write rejected lines to `quarantine` and valid records to `accepted/<entity>`."""
    rejected_df, accepted_dfs = _validate_and_split(lines, output_dir, ENTITIES)
    dfs_by_path = {f"accepted/{entity.name}": df for entity, df in accepted_dfs.items()}
    quarantine_df, *stored_dfs = _store_all(
        output_dir, {"quarantine": rejected_df, **dfs_by_path}
    )
    return IntakeResult(quarantine_df, dict(zip(accepted_dfs, stored_dfs, strict=True)))


def recover_header_mismatches(lines: DataFrame, output_dir: str) -> DataFrame:
    """Recover files rejected for a header mismatch by matching their columns by name.

    Records are written as typed tables to `recovered/<entity>`, without row numbers. The extracted
    raw values and the missing columns are written to `matched` and returned.
    """
    headers = store(
        csv_lines.faulty_headers(lines), files.join(output_dir, "faulty_headers")
    )
    matched_df = union_all(
        csv_lines.match_by_name(lines, headers, entity) for entity in ENTITIES
    )
    stored_df = store(matched_df, files.join(output_dir, "matched"))
    dfs_by_path = {
        f"recovered/{e.name}": csv_lines.typed_matches(stored_df, e) for e in ENTITIES
    }
    _store_all(output_dir, dfs_by_path)
    return stored_df


def build_order_master(
    lines: DataFrame, output_dir: str, run_date: datetime.date
) -> DataFrame:
    """Write the complete master table for all valid orders, keeping line_id for lineage.

    All drop folders are treated as one export. Their row numbers may collide, in which case
    the earlier line takes precedence.
    """
    rejected_df, accepted_dfs = _validate_and_split(
        lines, output_dir, (ORDERS, USERS, RESTAURANT)
    )
    cleaned_dfs = {
        entity: cleaning.clean(accepted_dfs[entity], entity, tie_breakers=["line_id"])
        for entity in (USERS, RESTAURANT)
    }
    cleaned_dfs[ORDERS] = cleaning.clean_values(
        accepted_dfs[ORDERS], ORDERS, run_date
    ).drop("serial_no")
    dfs_by_path = {
        tables.cleaned_path(entity): df for entity, df in cleaned_dfs.items()
    }
    users, restaurants, orders, _ = _store_all(
        output_dir, {**dfs_by_path, "quarantine": rejected_df}
    )
    master_df = masters.enrich_orders(orders, users, restaurants)
    return store(master_df, files.join(output_dir, tables.COMPLETE_MASTER.path))


def _validate_and_split(
    lines: DataFrame, output_dir: str, entities: Sequence[Entity]
) -> IntakeResult:
    headers = store(
        csv_lines.sound_headers(lines), files.join(output_dir, "sound_headers")
    )

    def get_valid_records(entity: Entity) -> DataFrame:
        records = csv_lines.screen(lines, headers, entity)
        return records.where(F.col("reason").isNull()).select(
            "line_id", *entity.columns
        )

    return IntakeResult(
        refused=union_all(
            csv_lines.refusals(lines, headers, entity) for entity in entities
        ),
        accepted={entity: get_valid_records(entity) for entity in entities},
    )


def _store_all(output_dir: str, dfs_by_path: dict[str, DataFrame]) -> list[DataFrame]:
    spark = next(iter(dfs_by_path.values())).sparkSession
    write_tasks = [
        partial(store, df, files.join(output_dir, path))
        for path, df in dfs_by_path.items()
    ]
    return run_concurrently(spark, *write_tasks)
