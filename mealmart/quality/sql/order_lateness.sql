SELECT *, sum(n_orders) OVER (PARTITION BY export_month ORDER BY days_late)
          / sum(n_orders) OVER (PARTITION BY export_month) AS share_arrived
FROM (
    SELECT date_trunc('month', exported_at)::DATE AS export_month,
           (exported_at::DATE - stated_date)::INTEGER AS days_late, count(*) AS n_orders
    FROM tidy_orders WHERE exported_at IS NOT NULL AND stated_date IS NOT NULL
    GROUP BY export_month, days_late
)
