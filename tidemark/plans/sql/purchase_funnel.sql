-- Per day (UTC+8): users with a view, a later cart, and a purchase after that cart.
WITH e AS (SELECT DISTINCT user_id, behavior, ts, seq, DATE '1970-01-01' + CAST((epoch_us(ts) + 28800000000) // 86400000000 AS INTEGER) AS day
           FROM user_behavior WHERE behavior IN ('pv', 'cart', 'buy') AND user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (behavior = 'pv') OVER (PARTITION BY day, user_id ORDER BY ts, seq) > 0 AS after_view FROM e),
c AS (SELECT *, count(*) FILTER (behavior = 'cart' AND after_view) OVER (PARTITION BY day, user_id ORDER BY ts, seq) > 0 AS after_cart FROM v)
SELECT day, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewed,
       count(DISTINCT user_id) FILTER (behavior = 'cart' AND after_view) AS carted,
       count(DISTINCT user_id) FILTER (behavior = 'buy' AND after_cart) AS bought
FROM c GROUP BY day HAVING viewed > 0
