-- Views per tumbling UTC hour, counted only when the hour ends after the greatest ts of all earlier rows.
WITH w AS (
  SELECT behavior, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM user_behavior
), v AS (SELECT (t // 3600000000 + 1) * 3600000000 AS e, p FROM w WHERE behavior = 'pv' AND t IS NOT NULL)
SELECT to_timestamp(e / 1000000) AS window_end, count(*) AS cnt FROM v WHERE p IS NULL OR e > p GROUP BY e
