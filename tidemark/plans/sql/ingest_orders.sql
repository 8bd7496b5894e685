-- Landed order lines with 4+ fields and strict integers in fields 1 and 4; an empty tx_id is null.
WITH l AS (
  SELECT file_path, line_no, value,
         CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0
  FROM landing_lines WHERE starts_with(file_path, 'landing/orders/')
), s AS (
  SELECT *, string_split(CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END, ',') AS f,
         CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END AS line
  FROM l
)
SELECT file_path, line_no, CAST(f[1] AS BIGINT) AS order_id, f[2] AS event_type, nullif(f[3], '') AS tx_id,
       to_timestamp(CAST(f[4] AS BIGINT)) AS ts
FROM s WHERE line <> '' AND len(f) >= 4 AND (regexp_matches(f[1], '^-?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_matches(f[4], '^-?[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
