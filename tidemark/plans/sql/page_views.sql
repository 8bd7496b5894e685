-- Views per tumbling UTC hour.
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, count(*) AS cnt
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1
