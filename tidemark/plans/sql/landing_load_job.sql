-- Per landed file of the five feeds: its lines, those loaded and rejected, and the times it spans.
WITH parsed AS (
  SELECT file_path, ts FROM {ingest_behavior} UNION ALL SELECT file_path, ts FROM {ingest_ad_clicks}
  UNION ALL SELECT file_path, ts FROM {ingest_logins} UNION ALL SELECT file_path, ts FROM {ingest_orders}
  UNION ALL SELECT file_path, ts FROM {ingest_receipts}
), marked AS (
  SELECT file_path, 1 AS loaded, ts FROM parsed UNION ALL SELECT file_path, 0, NULL FROM {landing_rejects}
)
SELECT file_path, split_part(file_path, '/', 2) AS feed, count(*) AS lines, sum(loaded)::BIGINT AS loaded,
       (count(*) - sum(loaded))::BIGINT AS rejected, min(ts) AS first_ts, max(ts) AS last_ts
FROM marked GROUP BY file_path
