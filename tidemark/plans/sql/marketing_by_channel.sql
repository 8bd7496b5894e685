-- Non-uninstall events per (channel, behavior) in 1 day windows sliding 5 s, by expanding each event into its 17,280 windows.
WITH e AS (
  SELECT channel, behavior, (epoch_us(ts) // 5000000 + i) * 5000000 AS e
  FROM market_events CROSS JOIN range(1, 17281) w(i)
  WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'uninstall'
)
SELECT to_timestamp((e - 86400000000) / 1000000) AS window_start, to_timestamp(e / 1000000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM e GROUP BY e, channel, behavior
