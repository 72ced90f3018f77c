"""Test loading into catalog tables and into an embedded database over JDBC."""

import uuid

import pytest

from mealmart.operators.frames import create_local_df
from mealmart.plans import tables
from mealmart.plans.transform import build_tables, clean_export
from mealmart.sinks import declared
from mealmart.sinks.catalog import CatalogTarget


def dishes(spark, *rows):
    return create_local_df(
        spark, rows, "f_id string, item string, veg_or_non_veg string"
    )


def test_temporary_database_is_dropped_on_exit(spark):
    with CatalogTarget.on_trial(spark) as target:
        target.create(declared.FOOD_METADATA)
    assert not spark.catalog.databaseExists(target.database)
