-- Users of each first day (UTC+8) who come back a number of days later.
WITH d AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST((epoch_us(ts) + 28800000000) // 86400000000 AS INTEGER) AS day
           FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM d)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, count(*) AS users,
       count(*) / (SELECT count(*) FROM c AS f WHERE f.day = c.cohort AND f.cohort = c.cohort) AS share
FROM c GROUP BY cohort, day
