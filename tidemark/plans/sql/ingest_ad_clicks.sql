-- Landed ad-click lines with 5+ fields and strict integers in fields 1, 2 and 5.
WITH l AS (
  SELECT file_path, line_no, value,
         CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0
  FROM landing_lines WHERE starts_with(file_path, 'landing/ad_clicks/')
), s AS (
  SELECT *, string_split(CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END, ',') AS f,
         CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END AS line
  FROM l
)
SELECT file_path, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS ad_id,
       f[3] AS province, f[4] AS city, to_timestamp(CAST(f[5] AS BIGINT)) AS ts
FROM s WHERE line <> '' AND len(f) >= 5 AND (regexp_matches(f[1], '^-?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_matches(f[2], '^-?[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) AND (regexp_matches(f[5], '^-?[0-9]+$') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)
