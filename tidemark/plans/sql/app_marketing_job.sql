-- Marketing events (no uninstalls) per channel and behavior, 1 day windows sliding 5 s, counted in windows ending after the greatest ts of all earlier rows.
WITH w AS (
  SELECT channel, behavior, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM market_events
), v AS (SELECT channel, behavior, t, p FROM w WHERE t IS NOT NULL AND behavior <> 'uninstall'),
c AS (
  SELECT (t // 5000000 + i) * 5000000 AS e, channel, behavior
  FROM v CROSS JOIN range(1, 17281) r(i)
  WHERE p IS NULL OR (t // 5000000 + i) * 5000000 > p
)
SELECT to_timestamp((e - 86400000000) / 1000000) AS window_start, to_timestamp(e / 1000000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM c GROUP BY e, channel, behavior
