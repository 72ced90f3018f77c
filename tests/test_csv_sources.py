"""Tests for reading CSV files from disk. The malformed files and lines are synthetic."""

import pytest

from mealmart.operators.frames import create_local_df
from mealmart.schemas import ENTITIES, FOOD, CSV_LINE_COLUMNS, MENU, as_ddl
from mealmart.sources.csv_export import CsvExport
from mealmart.sources.drop_folders import read_lines
from mealmart.sources.snapshot import Snapshot
from tests.support.builders import write_csv_export
from tests.support.comparison import assert_same_rows

FOOD_HEADER = ",f_id,item,veg_or_non_veg"


def write_and_read_csv(spark, export_dir, entity, text, **options):
    for other in ENTITIES:
        (export_dir / other.file_name).write_text(
            text if other is entity else "", encoding="utf-8"
        )
    return CsvExport(spark, str(export_dir), **options).raw(entity)


def make_lines_df(spark, path, *lines):
    rows = [
        (line_no, path, line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows, as_ddl(CSV_LINE_COLUMNS))


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    export = CsvExport(spark, write_csv_export(spark, awkward_dir, tmp_path / "csv"))
    converted = Snapshot.from_export(export, str(tmp_path / "snapshot"))
    for entity in ENTITIES:
        assert_same_rows(
            converted.raw(entity), Snapshot(spark, awkward_dir).raw(entity)
        )


def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path):
    text = 'header\n1,m1,two,f1,"Soup,Pie",₹350\n2,m2,5,f2\n3,m3,6,f3,Pie,1.5,surplus\n'
    expected = [
        (1, "m1", None, "f1", "Soup,Pie", None),
        (2, "m2", 5, "f2", None, None),
        (3, "m3", 6, "f3", "Pie", 1.5),
    ]
    assert_same_rows(write_and_read_csv(spark, tmp_path, MENU, text), expected)


def test_missing_row_number_column_shifts_fields(spark, tmp_path):
    shifted_df = write_and_read_csv(
        spark, tmp_path, FOOD, "f_id,item,veg_or_non_veg\nf1,Stew,Veg\n"
    )
    assert_same_rows(shifted_df, [(None, "Stew", "Veg", None)])
    with pytest.raises(ValueError, match="food.csv is faulty: no_row_number"):
        CsvExport(spark, str(tmp_path)).require_sound_headers()


def test_embedded_newlines_require_multi_line_option(spark, tmp_path):
    text = f'{FOOD_HEADER}\n1,f1,"two\nlines",Veg\n'
    assert write_and_read_csv(spark, tmp_path, FOOD, text).count() == 2
    multi_line_df = write_and_read_csv(spark, tmp_path, FOOD, text, multi_line=True)
    assert_same_rows(multi_line_df, [(1, "f1", "two\nlines", "Veg")])


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_by_dir = {
        "a": [f"line {n}" * (n % 3) for n in range(2000)] + ["end"],
        "b/c": ["x", "", "y"],
    }
    for subdir, lines in lines_by_dir.items():
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "food.csv").write_text("\r\n".join(lines))
    (tmp_path / "notes.txt").write_text("not a CSV file")

    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.dtypes == list(CSV_LINE_COLUMNS.items())
    assert lines_df.select("line_id").distinct().count() == lines_df.count()
    expected = [
        (f"file:{tmp_path}/{subdir}/food.csv", line_no, text)
        for subdir, lines in lines_by_dir.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(lines_df.drop("line_id"), expected)
