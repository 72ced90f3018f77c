"""Tests for the transform job: stored output, reruns and resume behaviour."""

import datetime
import logging
import shutil
from dataclasses import replace

import pytest

from mealmart.definitions import DefinitionRegistry
from mealmart.plans import tables
from mealmart.plans.full_run import delivery_names
from mealmart.plans.transform import build_tables, run_transform
from mealmart.sinks import declared
from mealmart.sources.csv_export import CsvExport
from mealmart.sources.snapshot import CLOSING_DATE
from tests.support.builders import write_csv_export
from tests.support.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def export_dir(spark, awkward_dir, tmp_path_factory):
    return write_csv_export(spark, awkward_dir, tmp_path_factory.mktemp("export"))


def assert_tables_match_sql(spark, output, data_dir):
    assert len(output.outcomes) == 13
    for path in output.outcomes:
        stage, name = path.split("/")
        statement = DefinitionRegistry().statement(
            f"clean_{name}" if stage == "stage1" else name
        )
        assert_matches_sql(
            spark.read.parquet(f"{output.folder}/{path}"), statement, data_dir
        )


def paths_with_outcome(output, outcome):
    return {path for path, actual in output.outcomes.items() if actual == outcome}


def test_resume_rebuilds_stale_or_corrupt_tables(spark, export_dir, tmp_path):
    export = shutil.copytree(export_dir, tmp_path / "export")

    def run_and_get_built_paths(run_date):
        output_dir = str(tmp_path / "output")
        output = run_transform(
            spark, str(export), output_dir, run_date, derived=[], resume=True
        )
        return paths_with_outcome(output, "built")

    assert len(run_and_get_built_paths(datetime.date(2000, 1, 1))) == 5
    assert "stage1/orders" in run_and_get_built_paths(CLOSING_DATE)
    next((tmp_path / "output/stage1/menu").glob("*.parquet")).write_bytes(b"")
    assert run_and_get_built_paths(CLOSING_DATE) == {"stage1/menu"}
    (export / "food.csv/part-late.csv").write_text("header\n999,fd-new,Pie,Veg\n")
    assert "stage1/food" in run_and_get_built_paths(CLOSING_DATE)


def test_delivery_name_depends_only_on_its_source_rows(spark, export_dir, tmp_path):
    export = CsvExport(spark, str(shutil.copytree(export_dir, tmp_path / "export")))
    part_y, part_z = (
        tmp_path / "export/orders.csv" / name for name in ("part-y.csv", "part-z.csv")
    )

    def apply_and_get_changed_tables(edit):
        old_identity = export.identity()
        old_names = delivery_names(export)
        edit()
        assert export.identity() != old_identity
        return {
            table
            for table, name in delivery_names(export).items()
            if name != old_names[table]
        }

    def split_part_file():
        part_y.write_text("header\n9002,,1,700,INR,1,1\n")
        part_z.write_text("header\n9001,,1,100,INR,1,1\n")

    part_y.write_text("header\n9001,,1,100,INR,1,1\n9002,,1,700,INR,1,1\n")
    assert apply_and_get_changed_tables(split_part_file) == set()
    assert (
        apply_and_get_changed_tables(
            next((tmp_path / "export/food.csv").glob("part*")).touch
        )
        == set()
    )
    changed_tables = apply_and_get_changed_tables(
        lambda: part_z.write_text("header\n9001,,1,900,INR,1,1\n")
    )
    assert changed_tables == {declared.COMPLETE_MASTER, declared.ORDERS_USERS_MASTER}


def test_withheld_columns_are_not_stored(spark, export_dir, tmp_path):
    run_transform(
        spark,
        export_dir,
        str(tmp_path),
        CLOSING_DATE,
        derived=[],
        withhold=["password"],
    )
    assert "password" not in spark.read.parquet(str(tmp_path / "stage1/users")).columns
