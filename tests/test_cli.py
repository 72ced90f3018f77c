"""End-to-end CLI tests, from CSV ingestion to warehouse loads, streaming and reports."""

import shutil
from pathlib import Path

import pytest

from mealmart.cli import main
from mealmart.sinks.declared import MANIFEST
from tests.support.builders import get_data_file_mtimes, write_csv_export


def mealmart(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def export_dir(spark, awkward_dir, tmp_path_factory):
    return write_csv_export(spark, awkward_dir, tmp_path_factory.mktemp("export"))


def test_full_run_loads_all_tables_idempotently(spark, export_dir, tmp_path):
    target_args = ("--database", "full_run", "--location", tmp_path / "warehouse")
    row_counts = []
    for options in (["--check-headers"], ["--resume"], []):
        next(Path(export_dir, "food.csv").glob("part*")).touch()
        assert (
            mealmart("run", export_dir, tmp_path / "output", *options, *target_args)
            == 0
        )
        row_counts.append(
            [spark.table(f"full_run.{table.name}").count() for table in MANIFEST]
        )
    assert all(row_counts[0]) and row_counts[0] == row_counts[1] == row_counts[2]


def test_stages_run_individually_and_feed_stream(
    spark, export_dir, awkward_dir, tmp_path, capsys
):
    output_dir = tmp_path / "output"
    assert mealmart("masters", output_dir) == 1
    assert mealmart("clean", export_dir, output_dir, "--run-date", "2030-01-02") == 0
    assert mealmart("masters", output_dir) == 0
    assert mealmart("summaries", output_dir) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("rows_read", "unmatched_rows", "control_total")
    )
    master_df = spark.read.parquet(str(output_dir / "stage2/complete_master_table"))
    assert not master_df.where("order_date = '2030-01-02'").isEmpty()
    assert mealmart("load", output_dir, "--database", "without_analyses") == 0

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/order_feed.parquet", input_dir)
    assert (
        mealmart(
            "stream",
            "daily-revenue",
            input_dir,
            tmp_path / "live",
            "--tables",
            output_dir,
        )
        == 0
    )
    assert mealmart("publish", tmp_path / "live/table", tmp_path / "revenue") == 0
    assert not spark.read.parquet(str(tmp_path / "revenue")).isEmpty()


def test_load_exits_nonzero_when_tables_fail(tmp_path):
    assert mealmart("load", tmp_path, "--database", "nothing_staged") == 1


def test_named_query_runs_on_converted_export(spark, export_dir, tmp_path):
    snapshot_dir = tmp_path / "snapshot"
    result_dir = tmp_path / "result"
    assert mealmart("snapshot", export_dir, snapshot_dir) == 0
    assert mealmart("query", "customer_rfm", snapshot_dir, "--output", result_dir) == 0
    assert "r_score" in spark.read.parquet(str(result_dir)).columns


def test_printed_report_is_not_truncated(awkward_dir, capsys):
    assert mealmart("query", "clean_orders", awkward_dir) == 0
    header, *rows = capsys.readouterr().out.splitlines()
    assert header.startswith("order_date\tsales_qty") and len(rows) == 1500


def test_named_query_uses_cli_date_options(spark, awkward_dir, tmp_path):
    def run_query(name, *options):
        assert (
            mealmart("query", name, awkward_dir, "--output", tmp_path / name, *options)
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    orders = run_query("clean_orders", "--run-date", "2030-01-02")
    assert not orders.where("order_date = '2030-01-02'").isEmpty()
    assert run_query("customer_rfm", "--day", "1000-01-01").isEmpty()
    assert mealmart("query", "clean_food", awkward_dir, "--day", "2024-01-01") == 1


def test_update_creates_table_and_is_idempotent(spark, awkward_dir, tmp_path):
    updates_path = f"{awkward_dir}/restaurant_updates.parquet"
    args = (
        "update",
        "merge-listings",
        updates_path,
        tmp_path,
        "--snapshot",
        awkward_dir,
    )
    assert mealmart(*args) == 0
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert mealmart(*args) == 0
    assert mtimes_before and get_data_file_mtimes(tmp_path) == mtimes_before


def test_intake_quarantines_malformed_line(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "drops/monday").mkdir(parents=True)
    text = ",f_id,item,veg_or_non_veg\n1,f1,Pie,Veg\n2,f2\n"
    (tmp_path / "drops/monday/food.csv").write_text(text)
    assert mealmart("intake", tmp_path / "drops", tmp_path / "output") == 0
    [quarantined_row] = spark.read.parquet(
        str(tmp_path / "output/quarantine")
    ).collect()
    assert (quarantined_row.line_text, quarantined_row.reason) == (
        "2,f2",
        "too_few_fields",
    )
