WITH counted(table_name, n_rows, rule_name, n_affected) AS (
    SELECT 'orders', count(*),
           unnest(['date_defaulted', 'currency_defaulted', 'date_lost', 'qty_defaulted',
                   'amount_defaulted']),
           unnest([count(*) FILTER (coalesce(trim(raw.order_date, ' '), '') = ''),
                   count(*) FILTER (coalesce(trim(raw.currency, ' '), '') = ''),
                   count(*) FILTER (tidy.order_date IS NULL),
                   count(*) FILTER (coalesce(raw.sales_qty, -1) < 0),
                   count(*) FILTER (coalesce(raw.sales_amount, -1) < 0)])
    FROM food_orders raw JOIN tidy_orders tidy USING (serial_no) WHERE exported_at IS NULL
    UNION ALL
    SELECT 'menu', count(*), unnest(['price_defaulted', 'price_negative']),
           unnest([count(*) FILTER (price IS NULL), count(*) FILTER (price < 0)])
    FROM winning_menu_rows SEMI JOIN clean_menu USING (menu_id)
    UNION ALL
    SELECT 'restaurant', count(*), unnest(['rating_lost', 'rating_count_lost', 'cost_lost']),
           unnest([count(raw.rating) - count(tidy.rating),
                   count(raw.rating_count) - count(tidy.rating_count),
                   count(raw.cost) - count(tidy.cost)])
    FROM winning_restaurant_rows raw JOIN clean_restaurant tidy USING (id)
    UNION ALL
    SELECT 'users', count(*), 'income_lost', count(raw.monthly_income) - count(tidy.monthly_income)
    FROM winning_user_rows raw JOIN clean_users tidy USING (user_id)
)
SELECT table_name, rule_name, n_rows, n_affected, n_affected / nullif(n_rows, 0) AS affected_share
FROM counted
