"""Test upserts, deletes and compaction on keyed Parquet tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from mealmart.operators.frames import create_local_df
from mealmart.runtime import files
from mealmart.sinks.keyed import KeyedTable
from tests.support.builders import (
    SimulatedFailure,
    get_data_file_mtimes,
    get_final_plan,
    stop,
)
from tests.support.comparison import assert_same_rows


def make_amounts_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, amount bigint")


def add(parts):
    return parts.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_merge_inserts_replaces_and_deletes(spark, tmp_path):
    df = make_amounts_df(spark, (1, 10), (1, 11), (2, 20), (3, 30), (None, 0))
    table = KeyedTable.create(df, str(tmp_path), ["id"])
    table.merge(
        make_amounts_df(spark, (1, 12), (4, 40), (None, 5)),
        delete=make_amounts_df(spark, (2, 0), (4, 0)),
    )
    reopened = KeyedTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(1, 12), (3, 30), (4, 40), (None, 5)])


def test_merge_writes_delta_without_rewriting_existing_files(spark, tmp_path):
    table = KeyedTable.create(
        make_amounts_df(spark, *[(n, n) for n in range(99)]), str(tmp_path), ["id"]
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    table.merge(create_local_df(spark, [(7, 0)], "id int, amount int"))
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.parquet(
            *map(str, mtimes_after.keys() - mtimes_before.keys())
        ).count()
        == 1
    )
    assert_same_rows(
        table.read(make_amounts_df(spark, (7, None), (8, None))), [(7, 0), (8, 8)]
    )


def test_table_accepts_inserts_after_all_rows_are_deleted(spark, tmp_path):
    df = make_amounts_df(spark, (1, 10), (2, 20))
    table = KeyedTable.create(df, str(tmp_path), ["id"])
    table.merge(make_amounts_df(spark), delete=df)
    assert table.read().isEmpty()
    table.compact()
    table.merge(df)
    assert_same_rows(table.read(), df)


def test_read_by_key_prunes_bucket_partitions(spark, tmp_path):
    df = make_amounts_df(spark, (None, 0), *[(n, n) for n in range(99)])
    table = KeyedTable.create(df, str(tmp_path), ["id"], min_buckets=16)
    actual = table.read(create_local_df(spark, [(7,), (None,)], "id int"))
    assert_same_rows(actual, [(7, 7), (None, 0)])
    assert re.search(
        r"PartitionFilters: \[key_bucket#\d+L IN \(\d+,\d+\)", get_final_plan(actual)
    )


@pytest.mark.parametrize("n_buckets", [1, 4])
def test_random_merges_and_compactions_match_reference_dict(spark, tmp_path, n_buckets):
    rng, keys, expected = random.Random(6), [None, *range(8)], {}
    table = KeyedTable.create(
        make_amounts_df(spark), str(tmp_path), ["id"], 3, n_buckets
    )
    for step in range(8):
        deletes, upserts = (dict.fromkeys(rng.sample(keys, 3), step) for _ in range(2))
        table.merge(
            make_amounts_df(spark, *upserts.items()),
            delete=make_amounts_df(spark, *deletes.items()),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(table.read(), expected.items())


def test_accumulate_applies_retried_batch_exactly_once(spark, tmp_path, monkeypatch):
    table = KeyedTable.create(make_amounts_df(spark), str(tmp_path), ["id"])
    table.accumulate(make_amounts_df(spark, (1, 1), (None, 1)), 0, add)
    second_batch = make_amounts_df(spark, (None, 10), (1, 10), (2, 10))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "write_note", stop)
        table.accumulate(second_batch, 1, add)
    assert_same_rows(table.read(), [(None, 1), (1, 1)])

    table.accumulate(second_batch, 1, add)
    table.compact()
    table.accumulate(second_batch, 1, add)
    assert_same_rows(table.read(), [(None, 11), (1, 11), (2, 10)])


def test_failed_compaction_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable.create(make_amounts_df(spark, (1, 10)), str(tmp_path), ["id"])
    table.merge(make_amounts_df(spark, (2, 20)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "write_note", stop)
        table.compact()
    table.merge(make_amounts_df(spark, (3, 30)))
    assert_same_rows(table.read(), [(1, 10), (2, 20), (3, 30)])


def test_opening_missing_table_or_creating_existing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path))
    KeyedTable.create(make_amounts_df(spark), str(tmp_path), ["id"])
    with pytest.raises(FileExistsError):
        KeyedTable.create(make_amounts_df(spark), str(tmp_path), ["id"])
