WITH visits AS (
    SELECT r_id, user_id, count(*) OVER (PARTITION BY r_id) AS size
    FROM food_orders WHERE r_id IS NOT NULL AND user_id IS NOT NULL GROUP BY r_id, user_id
), pairs AS (
    SELECT a.r_id, b.r_id AS other_r_id, count(*) AS shared_customers,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.r_id <> b.r_id
    GROUP BY a.r_id, b.r_id, a.size, b.size HAVING count(*) >= 2
)
SELECT r_id,
       row_number() OVER (PARTITION BY r_id ORDER BY overlap DESC, other_r_id)::INTEGER
           AS neighbour_rank,
       other_r_id, shared_customers, overlap
FROM pairs QUALIFY neighbour_rank <= 5
