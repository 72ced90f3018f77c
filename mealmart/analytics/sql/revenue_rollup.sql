SELECT currency, grain, if(grain LIKE 'city%', m.city, NULL) AS city,
       if(grain LIKE '%year', year(order_date), NULL)::INTEGER AS order_year, count(*) AS n_orders,
       count(DISTINCT user_id) AS n_customers, sum(sales_amount)::BIGINT AS revenue
FROM (SELECT *, unnest(['city_year', 'city', 'year', 'all']) AS grain FROM complete_master_table) m
GROUP BY ALL
