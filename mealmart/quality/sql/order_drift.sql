WITH traits AS (
    SELECT exported_at IS NULL AS in_export,
           if(currency = 'INR', 'home', 'other') AS currency,
           1::BIGINT << (length(bin(sales_qty)) - 1) AS lowest,
           if(sales_qty < 16, sales_qty::VARCHAR, lowest || '-' || (2 * lowest - 1)) AS portions,
           length(sales_amount::VARCHAR)::VARCHAR AS amount_digits,
           coalesce(strftime(stated_date, '%a'), 'undated') AS weekday,
           if(user_id IS NULL, 'guest', 'account') AS customer
    FROM tidy_orders
), counts AS (
    SELECT trait, bucket, count(*) FILTER (in_export) AS n_export,
           count(*) FILTER (NOT in_export) AS n_feed
    FROM traits UNPIVOT (bucket FOR trait IN (currency, portions, amount_digits, weekday, customer))
    GROUP BY trait, bucket
), shares AS (
    SELECT *, (n_export + 1) / sum(n_export + 1) OVER (PARTITION BY trait) AS before,
           (n_feed + 1) / sum(n_feed + 1) OVER (PARTITION BY trait) AS after
    FROM counts
)
SELECT trait, bucket, n_export, n_feed,
       sum((after - before) * ln(after / before)) OVER (PARTITION BY trait) AS trait_drift
FROM shares
