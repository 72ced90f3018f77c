"""Test physical plan properties that timings on small tables would not reveal."""

import re

import pytest

from mealmart.operators import cleaning, summaries
from mealmart.schemas import MENU, MENU_UPDATES
from mealmart.sources.snapshot import EXPORT_END, Snapshot
from tests.support.builders import get_final_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def data(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Snapshot(spark, awkward_dir)


def test_summary_prunes_unused_columns(data):
    plan = get_final_plan(
        summaries.restaurant_performance(data.orders, data.restaurants)
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sales_qty:int,sales_amount:int,user_id:bigint,r_id:bigint",
        "serial_no:bigint,id:bigint,name:string,city:string",
    }


def test_orders_are_aggregated_before_join(data):
    plan = get_final_plan(summaries.user_behavior_summary(data.orders, data.users))
    above_join, below_join = plan.split("Join", 1)
    assert "Aggregate" in below_join and "Aggregate" not in above_join


def test_null_key_filters_are_pushed_down(data):
    plan = get_final_plan(cleaning.drop_incomplete_rows(data.raw(MENU_UPDATES), MENU))
    assert (
        "PushedFilters: [IsNotNull(menu_id), IsNotNull(r_id), IsNotNull(f_id)]" in plan
    )


def test_filtered_date_is_parsed_once(data):
    orders = data.dated_orders
    plan = get_final_plan(orders.where(orders.order_date <= EXPORT_END))
    assert plan.count("try_cast(order_date") == 1


@pytest.mark.parametrize("master", ["menu_master", "complete_master"])
def test_master_tables_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    data, master
):
    assert not re.search(
        "Broadcast|Python|Cartesian", get_final_plan(getattr(data, master))
    )
