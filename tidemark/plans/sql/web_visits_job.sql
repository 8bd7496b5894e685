-- Requests of each visitor, split at pauses of 30 minutes or more.
WITH r AS (SELECT *, CASE WHEN user_id = '-' THEN ip ELSE user_id END AS visitor FROM {ingest_access_log}),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY visitor ORDER BY ts, seq) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM r),
v AS (SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM m)
SELECT visitor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests, count(DISTINCT url) AS pages,
       first(url ORDER BY ts, seq) AS entry_url, last(url ORDER BY ts, seq) AS exit_url
FROM v GROUP BY visitor, visit
