"""Test reports and data quality checks on small inputs against hand-calculated results."""

import datetime

import pytest

from mealmart.registry import named_queries
from tests.support.builders import add_feed_metadata, october
from tests.support.comparison import assert_same_rows
from tests.support.snapshots import write_snapshot

QUERIES = named_queries()
JAN, FEB, MAR, APR = (datetime.date(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given raw rows, numbered from 0. Omitted data columns are null."""

    def run_query(name, **tables):
        snapshot_dir = write_snapshot(
            tmp_path,
            {table: add_feed_metadata(*rows) for table, rows in tables.items()},
        )
        return QUERIES[name](spark, snapshot_dir)

    return run_query


def order(
    day="2024-01-10", user=None, at=None, amount=None, currency=None, **overrides
):
    values = {"order_date": day, "user_id": user, "r_id": at, "sales_amount": amount}
    return {**values, "currency": currency, **overrides}


def make_restaurant_row(r_id, **overrides):
    return {"id": r_id, **overrides}


def make_menu_row(menu_id, r_id=1, f_id="pie", price=None, **overrides):
    return {"menu_id": menu_id, "r_id": r_id, "f_id": f_id, "price": price, **overrides}


def make_food_row(f_id, veg_or_non_veg=None):
    return {"f_id": f_id, "item": f_id, "veg_or_non_veg": veg_or_non_veg}


def test_top_restaurants_break_ties_by_id_with_nulls_last(run):
    revenue = {1: 5, 2: 9, 3: 9, 4: 1, 77: 3, None: 3}
    result = run(
        "top_restaurants_by_city",
        restaurants=[
            make_restaurant_row(r_id, city="Oak", name="R") for r_id in (1, 2, 3, 4, 5)
        ],
        food_orders=[order(at=r_id, amount=amount) for r_id, amount in revenue.items()],
    )
    oak_rows = [("Oak", 1, 2, "R", 9), ("Oak", 2, 3, "R", 9), ("Oak", 3, 1, "R", 5)]
    unmatched_rows = [
        ("Unknown City", *rank_and_id, "Unknown Restaurant", 3)
        for rank_and_id in [(1, 77), (2, None)]
    ]
    assert_same_rows(result, oak_rows + unmatched_rows)


def test_spending_month_is_defaulted_for_blank_dates_and_null_for_malformed_dates(run):
    orders = [order(user=1, amount=10)] * 2 + [
        order("2024-01-31", amount=-4, currency=" inr")
    ]
    orders += [order(" ", 2, amount=7, currency="usd"), order("2024-1-5", 3, amount=1)]
    assert_same_rows(
        run("spending_by_month", food_orders=orders),
        [
            (JAN, "INR", 3, 1, 20, 20 / 3),
            (datetime.date(2024, 12, 1), "USD", 1, 1, 7, 7.0),
            (None, "INR", 1, 1, 1, 1.0),
        ],
    )


def test_cuisine_performance_counts_orders_per_cuisine_and_ignores_zero_ratings(run):
    result = run(
        "cuisine_performance",
        restaurants=[
            make_restaurant_row(1, cuisine="Pie, Soup,,Pie", rating="4"),
            make_restaurant_row(2, cuisine="Pie", rating="0"),
            make_restaurant_row(3, cuisine="Pie", rating="2.5"),
            make_restaurant_row(4, cuisine=" , "),
        ],
        food_orders=[order(at=r_id, amount=10) for r_id in (1, 1, 2, 3, 4, 9, None)],
    )
    expected = [
        ("Pie", 4, 3, 40, 3.5),
        ("Soup", 2, 1, 20, 4.0),
        ("Unknown", 3, 2, 30, None),
    ]
    assert_same_rows(result, expected)


def test_age_bands_round_down(run):
    demographics = {"gender": " f", "marital_status": "Single", "occupation": "Cook"}
    result = run(
        "demographic_orders",
        app_users=[
            {"user_id": n, "age": age, **demographics}
            for n, age in enumerate([20, 29, 30, -1])
        ],
        food_orders=[order(user=user, amount=6) for user in (0, 1, 1, 2, 3, 9, None)],
    )
    bands = [(20, 3, 18, 6.0), (30, 1, 6, 6.0), (-10, 1, 6, 6.0)]
    matched_rows = [("F", "Single", "Cook", *band) for band in bands]
    assert_same_rows(
        result, [*matched_rows, ("UNKNOWN", "Unknown", "Unknown", 0, 2, 12, 6.0)]
    )


def test_price_statistics_treat_missing_prices_as_zero_and_skip_unmatched_rows(run):
    prices = [None, -10.0, 30.0, 100.0, float("nan")]
    result = run(
        "menu_price_analysis",
        foods=[make_food_row("pie", "veg")],
        restaurants=[make_restaurant_row(1), make_restaurant_row(1)],
        menus=[make_menu_row(f"m{n}", price=price) for n, price in enumerate(prices)]
        + [
            make_menu_row("x", 2, price=1.0),
            make_menu_row("y", f_id="PIE"),
            make_menu_row("z", cuisine="A,B", price=5.0),
        ],
    )
    expected = [
        (None, "VEG", 5, 0.0, 100.0, 35.0, 20.0),
        ("A,B", "VEG", 1, 5.0, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(result, expected)


def test_city_grouping_is_case_sensitive(run):
    restaurants = [
        make_restaurant_row(1, city="Oak", rating="4", cost="Rs. 100", cuisine="b"),
        make_restaurant_row(2, city=" Oak ", rating="--", cost="300", cuisine="B,a"),
        make_restaurant_row(3, city="Oak", rating="3", cuisine=""),
        make_restaurant_row(4, city="oak", cuisine="b"),
        make_restaurant_row(5),
    ]
    assert_same_rows(
        run("city_restaurant_summary", restaurants=restaurants),
        [
            ("Oak", 3, 3.5, 200.0, ["", "B,a", "b"]),
            ("oak", 1, None, None, ["b"]),
            (None, 1, None, None, []),
        ],
    )
    assert_same_rows(
        run("city_spellings", restaurants=restaurants), [("oak", "Oak", 1)]
    )


def test_cuisine_growth_requires_consecutive_months(run):
    order_values = [
        ("2024-01-31", 1),
        ("2024-02-01", 1),
        ("2024-02-29", 2),
        ("2024-04-01", 2),
        ("", 2),
    ]
    result = run(
        "cuisine_trends",
        restaurants=[
            make_restaurant_row(1, cuisine="A,B"),
            make_restaurant_row(2, cuisine="A"),
        ],
        food_orders=[order(day, at=r_id) for day, r_id in order_values],
    )
    expected = [(JAN, "A", 1, 1.0, 1, None), (JAN, "B", 1, 1.0, 1, None)]
    expected += [(FEB, "A", 2, 1.0, 1, 2.0), (FEB, "B", 1, 0.5, 2, 1.0)]
    assert_same_rows(result, [*expected, (APR, "A", 1, 1.0, 1, None)])


def test_frequent_cuisine_sets_include_exactly_one_percent_support(run):
    orders = [order(user=user, at=1) for user in range(200)] + [
        order(at=3),
        order(user=500, at=9),
    ]
    orders += [
        order(user=0, at=2),
        order(user=0, at=2),
        order(user=1, at=2),
        order(user=2, at=3),
    ]
    restaurants = [
        make_restaurant_row(r_id, cuisine=cuisine)
        for r_id, cuisine in [(1, "a"), (2, "B"), (3, "C")]
    ]
    assert_same_rows(
        run("frequent_cuisine_sets", restaurants=restaurants, food_orders=orders),
        [("a", 1, 200, 1.0), ("B", 1, 2, 0.01), ("B,a", 2, 2, 0.01)],
    )


def test_tied_customers_get_equal_rfm_scores(run):
    orders = [order("2024-09-30", 1, amount=50)] * 2 + [
        order("2024-10-01", 4, amount=99)
    ]
    orders += [order("2024-09-20", user, amount=50) for user in (2, 3, None)]
    orders += [order("2024-09-01", 4, amount=900, currency="USD")]
    assert_same_rows(
        run("customer_rfm", food_orders=orders),
        [
            (1, 0, 2, 100, 4, 4, 4),
            (2, 10, 1, 50, 2, 1, 2),
            (3, 10, 1, 50, 2, 1, 2),
            (4, 29, 1, 0, 1, 1, 1),
        ],
    )


def test_cohort_retention_and_customer_growth_use_calendar_months(run):
    days_by_user = {
        1: ["01-31", "02-01", "02-02"],
        2: ["01-01", "03-31"],
        3: ["02-15"],
        None: ["01-01"],
    }
    orders = [
        order(f"2024-{day}", user)
        for user, days in days_by_user.items()
        for day in days
    ]
    assert_same_rows(
        run("cohort_retention", food_orders=orders),
        [
            (JAN, 0, 2, 2, 1.0),
            (JAN, 1, 1, 2, 0.5),
            (JAN, 2, 1, 2, 0.5),
            (FEB, 0, 1, 1, 1.0),
        ],
    )
    assert_same_rows(
        run("customer_growth", food_orders=orders),
        [(JAN, 2, 2, 0, 0, 0), (FEB, 2, 1, 1, 0, 1), (MAR, 1, 0, 0, 1, 2)],
    )


def test_reorder_requires_earlier_order_date_and_favourite_breaks_ties_by_recency(run):
    order_values = [
        (1, 1, 7),
        (1, 1, 7),
        (1, 2, 8),
        (1, 6, 8),
        (2, 5, 9),
        (2, 5, 3),
        (2, 9, None),
    ]
    orders = [order(f"2024-01-0{day}", user, r_id) for user, day, r_id in order_values]
    assert_same_rows(
        run("customer_reorder_habits", food_orders=orders),
        [(1, 4, 3, 2.5, 4, 0.25, 8), (2, 2, 1, None, None, 0.0, 3)],
    )


def test_chain_requires_multiple_outlets_and_top_outlet_breaks_ties_by_lowest_id(run):
    outlets = [("Fig", None, "2"), (" FIG ", "Oak", None), ("fig", None, "5")]
    outlets += [(name, "Oak", "1") for name in ("Solo", "", "")]
    result = run(
        "chain_performance",
        restaurants=[
            make_restaurant_row(r_id, name=name, city=city, rating=rating)
            for r_id, (name, city, rating) in enumerate(outlets)
        ],
        food_orders=[
            order(at=2, amount=8),
            order(at=1, amount=8),
            order("", 1, 0, 99, "USD"),
        ],
    )
    assert_same_rows(result, [("fig", 3, 1, 3.5, 3, 16, 1)])


def test_rollup_distinguishes_subtotals_from_null_years(run):
    orders = [
        order(user=1, at=1, amount=1),
        order("never", 1, 1, 10),
        order(user=2, amount=100),
    ]
    result = run(
        "revenue_rollup",
        restaurants=[make_restaurant_row(1, city="Oak")],
        food_orders=orders,
    )
    expected = [
        ("city_year", "Oak", 2024, 1, 1, 1),
        ("city_year", "Oak", None, 1, 1, 10),
        ("city_year", "Unknown City", 2024, 1, 1, 100),
        ("city", "Oak", None, 2, 1, 11),
        ("city", "Unknown City", None, 1, 1, 100),
        ("year", None, 2024, 2, 2, 101),
        ("year", None, None, 1, 1, 10),
        ("all", None, None, 3, 2, 111),
    ]
    assert_same_rows(result, [("INR", *row) for row in expected])


def test_rolling_revenue_windows_span_exactly_7_and_28_days(run):
    amounts = {1: 1, 7: 10, 8: 100, 28: 1000, 29: 10_000}
    orders = [
        order(f"2024-01-{day:02}", at=1, amount=amount)
        for day, amount in amounts.items()
    ]
    result = run(
        "restaurant_rolling_revenue", food_orders=[*orders, order(at=1, currency="USD")]
    )
    window_totals = [
        (1, 1, 1),
        (11, 11, 11),
        (110, 111, 111),
        (1000, 1111, 1111),
        (11_000, 11_110, 11_111),
    ]
    daily_rows = [
        (1, JAN.replace(day=day), 1, amount) for day, amount in amounts.items()
    ]
    assert_same_rows(
        result,
        [row + totals for row, totals in zip(daily_rows, window_totals, strict=True)],
    )


def test_scorecard_ranks_ties_equally_and_returns_null_share_for_zero_total(run):
    result = run(
        "restaurant_scorecard",
        foods=[
            make_food_row("pie", "Veg"),
            make_food_row("stew", "Non-veg"),
            make_food_row("tea", "ask"),
        ],
        restaurants=[
            make_restaurant_row(1, city="Oak"),
            make_restaurant_row(2, city="Oak"),
            make_restaurant_row(3, city="Oak"),
        ]
        + [make_restaurant_row(4)],
        menus=[
            make_menu_row("a", price=10.0),
            make_menu_row("b", 1, "stew", 30.0),
            make_menu_row("c", 1, "tea"),
        ],
        food_orders=[
            order(at=1, amount=5),
            order(at=2, amount=5),
            order("", 1, 3, 9, "USD"),
        ],
    )
    assert_same_rows(
        result.drop("name"),
        [
            (1, "Oak", 3, 0.5, 20.0, 1, 5, 0.5, 1),
            (2, "Oak", 0, None, None, 1, 5, 0.5, 1),
            (3, "Oak", 0, None, None, 1, 0, 0.0, 3),
            (4, None, 0, None, None, 0, 0, None, 1),
        ],
    )


def test_single_offer_city_is_omitted_but_contributes_to_price_index(run):
    offers = [
        (1, 10.0),
        (1, 50.0),
        (2, 10.0),
        (3, 20.0),
        (4, 40.0),
        (5, 60.0),
        (6, 1.0),
        (3, 0.0),
    ]
    cities = ["Oak", "Oak", "Oak", "Oak", "Elm", None]
    result = run(
        "dish_city_prices",
        foods=[make_food_row("pie")],
        restaurants=[
            make_restaurant_row(r_id, city=city) for r_id, city in enumerate(cities, 1)
        ],
        menus=[
            make_menu_row(f"m{n}", r_id, price=price)
            for n, (r_id, price) in enumerate(offers)
        ],
    )
    assert_same_rows(result, [("Oak", "pie", "pie", 4, 10.0, 1, 15.0, 0.75)])


def test_duplicate_orders_are_detected_after_cleaning(run):
    large_amount = 2_000_000_000
    orders = [order(user=2, at=1), *[order(at=1)] * 2, *[order("", 1, 1)] * 2]
    orders += [
        order(user=1, at=1, amount=large_amount, currency=code)
        for code in (None, " inr", "INR")
    ]
    expected = [
        (5, JAN.replace(day=10), 1, large_amount, "INR", 1, 1, 3, 2 * large_amount)
    ]
    assert_same_rows(run("repeated_orders", food_orders=orders), expected)


def test_outliers_must_exceed_upper_iqr_fence_and_require_20_orders(run):
    # Restaurant 1 has Q1 = 10 and Q3 = 20, so its upper fence (Q3 + 3 * IQR) is 50.
    amounts_by_restaurant = {1: [51, 50] + [10] * 9 + [20] * 9, 2: [999, 0] + [10] * 18}
    orders = [
        order(at=r_id, amount=amount)
        for r_id, amounts in amounts_by_restaurant.items()
        for amount in amounts
    ]
    assert_same_rows(
        run("order_amount_outliers", food_orders=orders), [(0, 1, "INR", 51, 50.0)]
    )


def test_price_change_detection_skips_null_prices(run):
    updates = [
        ("a", 5, 40.0),
        ("a", 2, -10.0),
        ("a", 3, None),
        ("a", 5, 20.0),
        ("b", 2, 7.0),
    ]
    result = run(
        "menu_price_changes",
        menus=[make_menu_row("a", price=10.0), make_menu_row("b")],
        menu_updates=[
            make_menu_row(menu_id, price=price, exported_at=october(day))
            for menu_id, day, price in updates
        ],
    )
    expected = [
        (0, "a", 1, october(5), 10.0, 40.0, 4.0),
        (3, "a", 1, october(5), 40.0, 20.0, 0.5),
    ]
    assert_same_rows(result, expected)


def test_orders_join_restaurant_version_as_of_export_time(run):
    order_exports = [(1, 4), (1, 5), (2, 4), (2, 6), (None, 9)]
    result = run(
        "orders_as_listed",
        restaurants=[make_restaurant_row(1, name="Old")],
        restaurant_updates=[
            make_restaurant_row(r_id, name="New", exported_at=october(5))
            for r_id in (1, 2)
        ],
        order_feed=[
            order(at=r_id, exported_at=october(day)) for r_id, day in order_exports
        ],
    )
    assert_same_rows(
        result.select("serial_no", "version_no", "name"),
        [(0, 1, "Old"), (1, 2, "New"), (2, None, None), (3, 1, "New"), (4, None, None)],
    )


def test_currency_conversion_uses_latest_valid_rate_as_of_order_date(run):
    quotes = [(5, 23, 70.0), (5, 23, 80.0), (5, 9, 60.0), (6, 0, 0.0), (10, 0, 99.0)]
    days = ["2024-01-04", "2024-01-05", "2024-01-09", "unknown"]
    result = run(
        "revenue_in_rupees",
        exchange_rates=[
            {
                "quoted_at": datetime.datetime(2024, 1, day, hour),
                "currency": " usd",
                "inr_per_unit": rate,
            }
            for day, hour, rate in quotes
        ],
        food_orders=[
            *(order(day, 1, 1, 2, "USD") for day in days),
            order(at=1, amount=3),
        ],
    )
    assert_same_rows(result, [(1, JAN, 4, 2, 1, 323.0), (1, None, 1, 0, 1, 0.0)])


def test_like_for_like_sales_include_only_months_with_orders_in_both_years(run):
    sales = [
        ("2023-01", 1, 10),
        ("2024-01", 1, 15),
        ("2024-01", 2, 7),
        ("2023-01", 3, 4),
    ]
    sales += [
        ("2023-01", 8, 0),
        ("2024-01", 8, 5),
        ("2023-02", 1, 9),
        ("2024-03", 1, 9),
    ]
    result = run(
        "like_for_like_sales",
        restaurants=[
            make_restaurant_row(1, city="Oak"),
            make_restaurant_row(2, city="Oak"),
            make_restaurant_row(3, city="Elm"),
        ],
        food_orders=[
            order(f"{month}-15", at=r_id, amount=amount)
            for month, r_id, amount in sales
        ],
    )
    assert_same_rows(
        result,
        [
            ("Oak", JAN, 1, 15, 10, 7, 0, 1.5),
            ("Elm", JAN, 0, 0, 0, 0, 4, None),
            ("Unknown City", JAN, 1, 5, 0, 0, 0, None),
        ],
    )


def test_csv_layout_recovery_uses_first_matching_header_column(run):
    # The malformed headers are synthetic test data.
    lines_by_path = {
        "a/food.csv": [
            '" Item ",f_id,item,veg',
            '"Pie, \\"hot\\"",f1,no,Veg',
            "Tea",
            " ",
        ],
        "b/food.csv": [",f_id,item,veg_or_non_veg", "1,f2,Sound,Veg"],
        "c/food.csv": [None, "f3,Lost,Veg"],
    }
    lines = [
        (path, n, text)
        for path in lines_by_path
        for n, text in enumerate(lines_by_path[path], 1)
        if text
    ]
    columns = ("line_id", "file_path", "line_no", "line_text")
    rows = [dict(zip(columns, (n, *line), strict=True)) for n, line in enumerate(lines)]
    assert_same_rows(
        run("csv_layout_recovery", csv_lines=rows),
        [
            (1, "a/food.csv", ["f1", 'Pie, "hot"', None], ["veg_or_non_veg"]),
            (2, "a/food.csv", [None, "Tea", None], ["veg_or_non_veg"]),
            (6, "c/food.csv", [None, None, None], ["f_id", "item", "veg_or_non_veg"]),
        ],
    )


def test_primary_key_check_fails_only_for_null_keys(run):
    assert_same_rows(
        run(
            "check_primary_keys",
            restaurants=[
                make_restaurant_row(1, city=""),
                make_restaurant_row(2),
                make_restaurant_row(2),
            ],
        ),
        [
            ("food_metadata", "f_id", 0, 0, 0, True),
            ("restaurant_metadata", "id", 2, 0, 0, True),
            ("restaurant_menu_summary", "r_id", 0, 0, 0, True),
            ("city_restaurant_summary", "city", 2, 1, 0, False),
        ],
    )


def test_text_length_limit_is_inclusive(run):
    result = run(
        "check_text_lengths",
        foods=[make_food_row("😀" * 50), make_food_row("f" * 50 + " ")],
    )
    assert_same_rows(
        result.where("table_name = 'food_metadata'").drop("table_name"),
        [("f_id", 50, 2, 1, 51), ("veg_or_non_veg", 20, 0, 0, None)],
    )


def test_reports_null_and_orphan_join_keys(run):
    tables = {
        "foods": [make_food_row("pie"), make_food_row("pie")],
        "restaurants": [make_restaurant_row(1)],
        "menus": [make_menu_row("a"), make_menu_row("b", 2, "PIE")],
        "food_orders": [order(at=r_id) for r_id in (1, 2, 2, None, None, None)],
    }
    assert_same_rows(
        run("profile_join_keys", **tables),
        [
            ("orders", "user_id", 6, 6, 0, 0),
            ("orders", "r_id", 6, 3, 2, 2),
            ("menu", "r_id", 2, 0, 2, 1),
            ("menu", "f_id", 2, 0, 2, 1),
            ("users", "user_id", 0, 0, 0, 0),
            ("restaurant", "id", 1, 0, 1, 1),
            ("food", "f_id", 1, 0, 1, 1),
        ],
    )
    orphans = [("menu.f_id", "PIE", 1), ("menu.r_id", "2", 1), ("orders.r_id", "2", 2)]
    assert_same_rows(run("orphan_keys", **tables), orphans)


def test_later_rows_are_duplicates_even_when_first_row_is_rejected(run):
    menus = [
        make_menu_row("a", None),
        make_menu_row("a"),
        make_menu_row("a", None),
        make_menu_row(None),
        make_menu_row("b"),
    ]
    assert_same_rows(
        run("rejected_rows", menus=menus),
        [
            ("menu", 0, "a", "null_reference", None, None),
            ("menu", 1, "a", "repeated_key", 0, True),
            ("menu", 2, "a", "repeated_key", 0, False),
            ("menu", 3, None, "null_key", None, None),
        ],
    )


def test_cleaning_audit_distinguishes_defaulted_from_unparseable_dates(run):
    orders = [
        order(" ", amount=0, sales_qty=0),
        order("\t", amount=-1, currency="\t", sales_qty=1),
    ]
    result = run("cleaning_audit", food_orders=orders)
    assert_same_rows(
        result.where("table_name IN ('orders', 'users')").drop("table_name"),
        [
            ("date_defaulted", 2, 1, 0.5),
            ("date_lost", 2, 1, 0.5),
            ("currency_defaulted", 2, 1, 0.5),
            ("qty_defaulted", 2, 0, 0.0),
            ("amount_defaulted", 2, 1, 0.5),
            ("income_lost", 0, 0, None),
        ],
    )


def test_preview_sorts_by_code_point_with_nulls_last(run):
    orders = [order(user=user) for user in (None, 3, 1, 1, None, 2)]
    result = run(
        "preview_rows",
        menus=[make_menu_row("a"), make_menu_row("B")],
        food_orders=orders,
    )
    assert_same_rows(
        result.select("row_no", "menu_id", "user_id"),
        [(1, "B", None), (2, "a", None)]
        + [(1, None, 1), (2, None, 1), (3, None, 2), (4, None, 3), (5, None, None)],
    )


def test_email_cleaning_normalises_case_and_spaces_but_keeps_tabs_and_empty_strings(
    run,
):
    emails = [" A@x", "a@x", "a@x\t", "", "", None]
    users = [
        {"user_id": user_id, "email": email} for user_id, email in enumerate(emails)
    ]
    assert_same_rows(
        run("shared_email_accounts", app_users=users), [(0, 0, 2), (1, 0, 2)]
    )
    profile = run("profile_text_columns", app_users=users).where(
        "column_name = 'email'"
    )
    assert_same_rows(profile, [("users", "email", 6, 1, 2, 1, 4)])


def test_redelivered_order_is_counted_in_deliveries_but_deduplicated_for_lateness(run):
    feed = [
        order(day)
        for day in ("2024-10-01", "2024-10-01", "2024-09-21", "2024-10-03", "")
    ]
    feed.append(order("2024-09-21", serial_no=2))
    export_date = october(1).date()
    assert_same_rows(
        run("feed_deliveries", order_feed=feed), [("order_feed", export_date, 5, 1, 0)]
    )
    assert_same_rows(
        run("order_lateness", order_feed=feed),
        [
            (export_date, -2, 1, 0.25),
            (export_date, 0, 2, 0.75),
            (export_date, 10, 1, 1.0),
        ],
    )


def test_detects_drift_in_large_order_quantities(run):
    result = run(
        "order_drift",
        food_orders=[order(sales_qty=quantity) for quantity in (15, 16, 31)],
        order_feed=[order(sales_qty=quantity) for quantity in (15, 32, 63)],
    )
    # Each large-quantity bucket's share shifts between 3/6 and 1/6, adding ln(3) / 3 to the drift.
    drift = 2 * 1.0986122886681098 / 3
    assert_same_rows(
        result.where("trait = 'portions'").drop("trait"),
        [("15", 1, 1, drift), ("16-31", 2, 0, drift), ("32-63", 0, 2, drift)],
    )
