WITH dishes AS (
    SELECT r_id, f_id, count(*) OVER (PARTITION BY r_id) AS size
    FROM clean_menu GROUP BY r_id, f_id QUALIFY size >= 5
)
SELECT a.r_id, b.r_id AS other_r_id, count(*) AS shared_dishes,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM dishes a JOIN dishes b ON a.f_id = b.f_id AND a.r_id < b.r_id
GROUP BY a.r_id, b.r_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
