-- Views, distinct visitors and views per visitor per tumbling UTC hour.
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, count(*) AS views,
       count(DISTINCT user_id) AS visitors,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END AS views_per_visitor
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1
