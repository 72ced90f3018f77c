"""Test that incremental jobs are idempotent, preserve unaffected data and recover from failures."""

import datetime

import pytest
from pyspark.sql import functions as F
from mealmart.incremental import menus, restaurants
from mealmart.incremental.jobs import UPDATE_JOBS
from mealmart.operators import cleaning
from mealmart.schemas import MENU, MENU_UPDATES, RESTAURANT, RESTAURANT_UPDATES
from mealmart.sinks.keyed import KeyedTable
from mealmart.sources.snapshot import Snapshot
from tests.support.builders import (
    SimulatedFailure,
    get_data_file_mtimes,
    simulate_interrupted_write,
    october,
    make_raw_df,
    stop,
)
from tests.support.comparison import assert_same_rows


@pytest.fixture
def data(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.mark.parametrize("name", UPDATE_JOBS)
def test_update_jobs_are_idempotent(spark, data, tmp_path, name):
    def read_output():
        [path] = (
            str(path)
            for path in tmp_path.iterdir()
            if path.name in ("table", "summary")
        )
        is_keyed = KeyedTable.exists(spark, path)
        return KeyedTable(spark, path).read() if is_keyed else spark.read.parquet(path)

    job, outputs = UPDATE_JOBS[name], []
    for _ in range(2):
        job.run(data, data.raw(job.feed), str(tmp_path))
        outputs.append(read_output().collect())
    assert outputs[0]
    assert_same_rows(*outputs)


@pytest.mark.parametrize("name", ["append-orders", "backfill-months"])
def test_interrupted_append_commits_no_rows(spark, data, tmp_path, name):
    job, row_counts = UPDATE_JOBS[name], []
    for _ in range(2):
        job.run(data, data.raw(job.feed), str(tmp_path))
        row_counts.append(spark.read.parquet(str(tmp_path / "table")).count())
        simulate_interrupted_write(tmp_path / "table")
    assert row_counts[0] == row_counts[1]


@pytest.mark.parametrize("name", ["merge-listings", "merge-menus"])
def test_merge_handles_out_of_order_batches(data, tmp_path, name):
    job = UPDATE_JOBS[name]
    updates = data.raw(job.feed)
    is_newer = F.month("exported_at") == 11
    job.run(data, updates.where(is_newer), str(tmp_path / "reversed"))
    result = job.run(data, updates.where(~is_newer), str(tmp_path / "reversed"))
    expected = job.run(data, updates, str(tmp_path / "at_once"))
    assert_same_rows(result.drop("outcome"), expected.drop("outcome"))


def test_repair_is_independent_of_batch_order(spark, data, tmp_path):
    job = UPDATE_JOBS["repair-restaurants"]
    order_r_ids = data.orders.select("r_id").dropna()
    r_id = order_r_ids.subtract(data.restaurants.select("id")).first().r_id
    older, newer = (
        make_raw_df(
            spark,
            RESTAURANT_UPDATES,
            {"id": r_id, "exported_at": october(day), "name": name},
        )
        for day, name in [(2, "Older"), (9, "Newer")]
    )
    for subdir, batches in {"forth": [older, newer], "back": [newer, older]}.items():
        *_, repaired = (
            job.run(data, batch_df, str(tmp_path / subdir)) for batch_df in batches
        )
        assert {row.restaurant_name for row in repaired.collect()} == {"Newer"}
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{ordering}/table")
            for ordering in ("forth", "back")
        )
    )


def test_repeated_upsert_is_noop(data, tmp_path):
    table = restaurants.create_listings_table(data.restaurants, str(tmp_path))
    first_result = restaurants.upsert_listings(
        table, data.raw(RESTAURANT_UPDATES)
    ).collect()
    assert {row.outcome for row in first_result} == {"inserted", "updated", "unchanged"}
    mtimes_before = get_data_file_mtimes(tmp_path)
    second_result = restaurants.upsert_listings(table, data.raw(RESTAURANT_UPDATES))
    assert_same_rows(second_result, [(*row[:-1], "unchanged") for row in first_result])
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_reverting_to_earlier_values_creates_new_scd2_version(spark):
    listings = cleaning.clean(
        make_raw_df(spark, RESTAURANT, {"id": 1, "name": "A"}), RESTAURANT
    )
    names = [(2, " A "), (5, "A"), (3, "ignored"), (3, "B"), (4, "B")]
    updates = [
        {"id": 1, "exported_at": october(day), "name": name} for day, name in names
    ]
    history = restaurants.restaurant_history(
        listings, make_raw_df(spark, RESTAURANT_UPDATES, *updates)
    )
    assert_same_rows(
        history.select("version_no", "name", "valid_from", "valid_to"),
        [
            (1, "A", None, october(3)),
            (2, "B", october(3), october(5)),
            (3, "A", october(5), None),
        ],
    )


def test_retry_removes_moved_menu_from_previous_restaurant(
    spark, tmp_path, monkeypatch
):
    entry = {"menu_id": "m1", "f_id": "f", "r_id": 1, "price": 10.0}
    menu = cleaning.clean(make_raw_df(spark, MENU, entry), MENU)
    menu_store = menus.MenuStore.open(str(tmp_path), menu)
    update_df = make_raw_df(spark, MENU_UPDATES, {**entry, "r_id": 2, "price": -30.0})
    monkeypatch.setattr(menu_store.menu, "merge", stop)
    with pytest.raises(SimulatedFailure):
        menu_store.apply(update_df)

    reopened = menus.MenuStore.open(str(tmp_path), menu)
    reopened.apply(update_df)
    assert_same_rows(reopened.summary.read(), [(2, ["m1"], 30.0, 1)])
    assert_same_rows(
        reopened.menu.read(), [("m1", 2, "f", None, 30.0, (october(1), 0))]
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    reopened.apply(update_df)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
