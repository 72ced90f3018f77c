WITH RECURSIVE baskets AS (
    SELECT tags, count(*) AS weight, sum(count(*)) OVER () AS total
    FROM (
        SELECT list_sort(list(DISTINCT tag)) AS tags
        FROM dated_orders JOIN restaurant_tags USING (r_id)
        WHERE user_id IS NOT NULL GROUP BY user_id, order_month
    )
    GROUP BY tags
), subsets(chosen, tags, weight, total) AS (
    SELECT []::VARCHAR[], tags, weight, total FROM baskets
    UNION ALL
    SELECT list_append(chosen, tag), tags, weight, total
    FROM (SELECT *, unnest(tags) AS tag FROM subsets WHERE len(chosen) < 5)
    WHERE len(chosen) = 0 OR tag > chosen[-1]
    QUALIFY 100 * sum(weight) OVER (PARTITION BY chosen, tag) >= total
)
SELECT array_to_string(chosen, ',') AS cuisines, len(chosen)::INTEGER AS set_size,
       sum(weight)::BIGINT AS n_baskets, sum(weight) / total AS support
FROM subsets WHERE len(chosen) > 0 GROUP BY chosen, total
