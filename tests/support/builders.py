"""Helpers for building small test inputs."""

import datetime
import shutil
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mealmart.operators.frames import create_local_df
from mealmart.schemas import ENTITIES, Entity, Feed, as_ddl
from mealmart.sources.snapshot import Snapshot


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_: object) -> None:
    raise SimulatedFailure


def make_raw_df(
    spark: SparkSession, source: Entity | Feed, *rows: Mapping
) -> DataFrame:
    """Build a raw DataFrame with default feed metadata and nulls for other omitted columns."""
    return create_local_df(
        spark,
        [
            [row.get(name) for name in source.columns]
            for row in add_feed_metadata(*rows)
        ],
        as_ddl(source.columns),
    )


def add_feed_metadata(*rows: Mapping) -> list[dict]:
    return [
        {"serial_no": n, "exported_at": october(1), **row} for n, row in enumerate(rows)
    ]


def october(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 10, day)


def write_csv_export(spark: SparkSession, data_dir: str, output_dir: Path) -> str:
    """Export a snapshot's raw tables to CSV, preserving their values."""
    for entity in ENTITIES:
        Snapshot(spark, data_dir).raw(entity).write.csv(
            str(output_dir / entity.file_name),
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return str(output_dir)


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the mtime of each Parquet file under `directory`, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def simulate_interrupted_write(output_dir: Path) -> None:
    """Create the temporary files left in `output_dir` by a write killed after one task commits."""
    task_dir = output_dir / "_temporary/0/task_202410010000_0000_m_000000"
    for path in get_data_file_mtimes(output_dir):
        temp_path = (
            task_dir / path.parent.relative_to(output_dir) / f"killed-{path.name}"
        )
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(path, temp_path)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
