-- Landed receipt lines with 3+ fields and a strict integer in field 3.
WITH l AS (
  SELECT file_path, line_no, value,
         CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0
  FROM landing_lines WHERE starts_with(file_path, 'landing/receipts/')
), s AS (
  SELECT *, string_split(CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END, ',') AS f,
         CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END AS line
  FROM l
)
SELECT file_path, line_no, f[1] AS tx_id, f[2] AS pay_channel, to_timestamp(CAST(f[3] AS BIGINT)) AS ts
FROM s WHERE line <> '' AND len(f) >= 3 AND (regexp_matches(f[3], '^-?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
