-- Landed lines of the five known feeds that their parser rejects, with the first reason.
WITH l AS (
  SELECT file_path, line_no, value, regexp_extract(file_path, '^landing/([^/]+)/', 1) AS feed,
         CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0
  FROM landing_lines WHERE starts_with(file_path, 'landing/')
), s AS (
  SELECT file_path, line_no, value, feed,
         CASE WHEN ends_with(v0, chr(13)) THEN left(v0, length(v0) - 1) ELSE v0 END AS line
  FROM l WHERE feed IN ('behavior', 'ad_clicks', 'logins', 'orders', 'receipts')
), f AS (
  SELECT *, string_split(line, ',') AS f,
         CASE feed WHEN 'behavior' THEN 5 WHEN 'ad_clicks' THEN 5 WHEN 'logins' THEN 4
                   WHEN 'orders' THEN 4 ELSE 3 END AS min_fields,
         CASE feed WHEN 'behavior' THEN [1, 2, 3, 5] WHEN 'ad_clicks' THEN [1, 2, 5] WHEN 'logins' THEN [1, 4]
                   WHEN 'orders' THEN [1, 4] ELSE [3] END AS numeric_fields
  FROM s
), checked AS (
  SELECT *, len(list_filter(numeric_fields, lambda k: NOT (
             regexp_matches(f[k], '^-?[0-9]+$')
             AND (CASE WHEN feed = 'behavior' AND k = 3 THEN TRY_CAST(f[k] AS INTEGER) IS NOT NULL
                       ELSE TRY_CAST(f[k] AS BIGINT) IS NOT NULL END)))) AS bad
  FROM f
)
SELECT file_path, line_no, feed,
       CASE WHEN line = '' THEN 'blank' WHEN len(f) < min_fields THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
       value
FROM checked WHERE line = '' OR len(f) < min_fields OR bad > 0
