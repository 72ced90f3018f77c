"""Tests for deduplication and filtering, and for the downstream master and summary tables."""

import pytest
from pyspark.sql import functions as F

from mealmart.operators import cleaning, masters, summaries
from mealmart.schemas import ENTITIES, FOOD, MENU, ORDERS, RESTAURANT, USERS
from mealmart.sources.snapshot import CLOSING_DATE, Snapshot
from tests.support.builders import make_raw_df
from tests.support.comparison import assert_same_rows


def test_deduplication_keeps_entire_first_row_per_key(spark):
    raw_df = make_raw_df(
        spark,
        FOOD,
        {"serial_no": 9, "f_id": "a", "item": "later", "veg_or_non_veg": "Veg"},
        {"serial_no": 2, "f_id": "a", "item": " first "},
        {"serial_no": 3, "f_id": "A", "item": "another dish"},
        {"serial_no": 4, "item": "no key"},
    )
    assert_same_rows(
        cleaning.clean(raw_df, FOOD),
        [("a", "first", None), ("A", "another dish", None)],
    )


def test_incomplete_first_row_is_not_replaced_by_later_duplicate(spark):
    raw_df = make_raw_df(
        spark,
        MENU,
        {"menu_id": "m1", "f_id": "a"},
        {"menu_id": "m1", "f_id": "a", "r_id": 1},
        {"menu_id": "m2", "f_id": "a", "r_id": 1},
    )
    assert_same_rows(cleaning.clean(raw_df, MENU), [("m2", 1, "a", None, 0.0)])


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_is_independent_of_input_order(spark, awkward_dir, entity):
    raw_df = Snapshot(spark, awkward_dir).raw(entity)
    shuffled_df = raw_df.repartition(5).sortWithinPartitions(F.desc("serial_no"))
    assert_same_rows(
        cleaning.clean(shuffled_df, entity), cleaning.clean(raw_df, entity)
    )


def test_defaults_replace_nulls_but_not_empty_strings(spark):
    orders = make_raw_df(spark, ORDERS, {"user_id": 1, "r_id": 1}, {})
    users = cleaning.clean(
        make_raw_df(spark, USERS, {"user_id": 1, "name": " "}), USERS
    )
    restaurants = cleaning.clean(
        make_raw_df(spark, RESTAURANT, {"id": 1, "city": ""}), RESTAURANT
    )
    master_df = masters.enrich_orders(
        cleaning.clean(orders, ORDERS, CLOSING_DATE), users, restaurants
    )

    order_defaults = (CLOSING_DATE, 1, 0, "INR")
    user_defaults = ("unknown@example.com", 0, "UNKNOWN", "Unknown", "Unknown", 0)
    default_name = "Unknown Restaurant"
    restaurant_defaults = (0.0, 0, 0, "Unknown", None, None)
    assert_same_rows(
        master_df,
        [
            (
                *order_defaults,
                1,
                "",
                *user_defaults,
                1,
                default_name,
                "",
                *restaurant_defaults,
            ),
            (
                *order_defaults,
                None,
                "Unknown User",
                *user_defaults,
                None,
                default_name,
                "Unknown City",
                *restaurant_defaults,
            ),
        ],
    )


def test_masters_and_summaries_preserve_order_count_and_revenue(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    count, revenue = snapshot.orders.agg(F.count("*"), F.sum("sales_amount")).first()
    assert count == snapshot.raw(ORDERS).count()
    assert snapshot.complete_master.agg(
        F.count("*"), F.sum("sales_amount")
    ).first() == (count, revenue)
    by_user = summaries.user_behavior_summary(snapshot.orders, snapshot.users)
    assert by_user.agg(F.sum("total_spent")).first() == (revenue,)
    by_restaurant = summaries.restaurant_performance(
        snapshot.orders, snapshot.restaurants
    )
    assert by_restaurant.agg(F.sum("n_orders"), F.sum("total_revenue")).first() == (
        count,
        revenue,
    )
