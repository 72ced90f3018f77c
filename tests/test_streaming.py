"""Test streaming jobs with a crash injected between writing and committing a micro-batch."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from mealmart.operators import cleaning, masters, summaries
from mealmart.schemas import FOOD, MENU, ORDER_FEED, RESTAURANT
from mealmart.sources.snapshot import Snapshot
from mealmart.streaming.customer_summary import CustomerSummaryJob
from mealmart.streaming.daily_revenue import DailyRevenueJob
from mealmart.streaming.menu_master import MenuMasterJob
from mealmart.streaming.order_master import OrderMasterJob
from mealmart.streaming.spells import OrderingSpellsJob
from tests.support.builders import add_feed_metadata, october, make_raw_df
from tests.support.comparison import assert_same_rows
from tests.support.snapshots import make_edge_case_tables, write_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a job runner that processes one file per micro-batch and replays the second batch."""

    def run_job(job_class, job_args, batches):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = job_class(spark, str(input_dir), str(tmp_path / "output"), *job_args)
        apply_batch = job.apply_batch

        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("crashed after the write")

        for batch_index, rows in enumerate(batches):
            write_table(input_dir / f"{batch_index}.parquet", job.feed.columns, rows)
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(job, "apply_batch", apply_and_crash)
                    with pytest.raises(
                        StreamingQueryException, match="crashed after the write"
                    ):
                        job.start().awaitTermination()
            job.start().awaitTermination()
        return job.read()

    return run_job


@pytest.fixture(scope="module")
def order_deliveries():
    rows = make_edge_case_tables()[ORDER_FEED.dataset]
    return [rows[:300], rows[200:700], rows[700:] + rows[:50]]


def test_orders_are_written_to_master_exactly_once(
    spark, run, awkward_dir, order_deliveries
):
    data = Snapshot(spark, awkward_dir)
    master = run(
        OrderMasterJob, (data.users, data.restaurants, data.run_date), order_deliveries
    )
    expected = masters.enrich_orders(data.feed_orders, data.users, data.restaurants)
    assert_same_rows(master.drop("serial_no"), expected)


def test_customer_summary_matches_batch_result(
    spark, run, awkward_dir, order_deliveries
):
    data = Snapshot(spark, awkward_dir)
    summary = run(CustomerSummaryJob, (data.users, data.run_date), order_deliveries)
    assert_same_rows(
        summary, summaries.user_behavior_summary(data.feed_orders, data.users)
    )


def test_daily_revenue_counts_orders_as_late_after_one_week(spark, run):
    listings = cleaning.clean(
        make_raw_df(spark, RESTAURANT, {"id": 1, "city": "Oak"}), RESTAURANT
    )
    order = {"order_date": "2024-10-01", "r_id": 1}
    on_time, just_before_cutoff, late, unmatched, undated = add_feed_metadata(
        {**order, "sales_amount": 1},
        {
            **order,
            "sales_amount": 10,
            "exported_at": october(8).replace(hour=23, minute=59),
        },
        {**order, "sales_amount": 100, "exported_at": october(9)},
        {**order, "sales_amount": 1000, "r_id": 2},
        {"r_id": 1, "sales_amount": 10000},
    )
    batches = [
        [late, undated],
        [on_time, late, unmatched],
        [just_before_cutoff, on_time],
    ]
    day = datetime.date(2024, 10, 1)
    assert_same_rows(
        run(DailyRevenueJob, (listings,), batches),
        [
            (day, "Oak", "INR", 2, 11, 1, 100),
            (day, "Unknown City", "INR", 1, 1000, 0, 0),
        ],
    )


def test_late_order_merges_two_sessions(run):
    def make_order(user_id, day, currency="INR"):
        values = {"user_id": user_id, "sales_amount": 10, "currency": currency}
        return {**values, "order_date": f"2024-10-{day:02}"}

    first, last, bridging, in_session, other_first, other_last, anonymous = (
        add_feed_metadata(
            *(
                make_order(1, 1),
                make_order(1, 29),
                make_order(1, 15, "USD"),
                make_order(1, 2),
            ),
            *(make_order(2, 1), make_order(2, 16), make_order(None, 1)),
        )
    )
    batches = [
        [first, last, other_first, anonymous],
        [bridging, other_last],
        [in_session, bridging],
    ]
    expected = [(1, 1, 29, 4, 30), (2, 1, 1, 1, 10), (2, 16, 16, 1, 10)]
    assert_same_rows(
        run(OrderingSpellsJob, (), batches),
        [
            (user, october(start).date(), october(end).date(), *rest)
            for user, start, end, *rest in expected
        ],
    )


def test_stale_menu_update_does_not_overwrite_or_restore_rows(spark, run):
    def make_entry(menu_id, day, price, f_id="listed"):
        values = {"menu_id": menu_id, "r_id": 1, "f_id": f_id, "price": price}
        return {**values, "exported_at": october(day)}

    food = cleaning.clean(make_raw_df(spark, FOOD, {"f_id": "listed"}), FOOD)
    listings = cleaning.clean(make_raw_df(spark, RESTAURANT, {"id": 1}), RESTAURANT)
    initial_entries = [
        make_entry(menu_id, 1, 1.0) for menu_id in ("same", "changed", "removed")
    ]
    initial_master = masters.menu_restaurant_master(
        cleaning.clean(make_raw_df(spark, MENU, *initial_entries), MENU), food, listings
    )
    newer, deletion, older, stale_reinsert, loses_tie, wins_tie, incomplete = (
        add_feed_metadata(
            make_entry("changed", 9, 9.0),
            make_entry("removed", 9, 9.0, f_id="unlisted"),
            make_entry("changed", 2, 2.0),
            make_entry("removed", 2, 2.0),
            make_entry("added", 5, 6.0),
            make_entry("added", 5, -5.0),
            make_entry("same", 9, 9.0, f_id=None),
        )
    )
    batches = [
        [newer, wins_tie],
        [deletion, older, incomplete],
        [stale_reinsert, loses_tie, newer],
    ]
    master = run(MenuMasterJob, (initial_master, food, listings), batches)
    assert_same_rows(
        master.select("menu_id", "price", "updated_at"),
        [("same", 1.0, None), ("changed", 9.0, october(9)), ("added", 5.0, october(5))],
    )
