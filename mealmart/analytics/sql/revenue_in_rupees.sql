WITH quotes AS (
    SELECT coalesce(nullif(upper(trim(currency, ' ')), ''), 'INR') AS code, quoted_at::DATE AS day,
           arg_max(inr_per_unit, (quoted_at, serial_no)) AS closing
    FROM exchange_rates WHERE isfinite(inr_per_unit) AND inr_per_unit > 0 GROUP BY ALL
), rated AS (
    SELECT *, if(currency = 'INR', 1, (
        SELECT arg_max(closing, day) FROM quotes WHERE code = currency AND day <= order_date
    )) AS rate
    FROM clean_orders
)
SELECT r_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_orders,
       count(rate) FILTER (currency <> 'INR') AS n_converted,
       count(*) FILTER (rate IS NULL) AS n_unconverted,
       coalesce(sum(sales_amount * rate), 0) AS revenue_inr
FROM rated GROUP BY ALL
