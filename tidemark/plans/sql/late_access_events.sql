-- Lateness class of every GET request from how many of its 120 windows fired or expired.
WITH l AS (SELECT seq, value, string_split(value, ' ') AS tok FROM access_lines),
p AS (
  SELECT seq, tok[1] AS ip, tok[3] AS user_id, tok[6] AS method, tok[7] AS url,
         epoch_us(CASE WHEN regexp_matches(tok[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                       THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END) AS t,
         len(tok) AS n
  FROM l
), parsed AS (SELECT * FROM p WHERE n >= 7 AND t IS NOT NULL), wm AS (
  SELECT *, max(t) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS w
  FROM parsed
), req AS (SELECT seq, url, t, w FROM wm WHERE method = 'GET'),
pairs AS (
  SELECT seq, url, t, w, (t // 5000000 + i) * 5000000 AS e FROM req CROSS JOIN range(1, 121) r(i)
), k AS (
  SELECT seq, any_value(url) AS url, any_value(t) AS t, any_value(w) AS w,
         count(*) FILTER (WHERE w IS NOT NULL AND e - 1000 <= w) AS fired,
         count(*) FILTER (WHERE w IS NOT NULL AND e - 1000 + 60000000 <= w) AS expired
  FROM pairs GROUP BY seq
)
SELECT seq, to_timestamp(t / 1000000) AS ts, url, to_timestamp(w / 1000000) AS watermark,
       CASE WHEN fired = 0 THEN 'on_time' WHEN expired = 0 THEN 'late_accepted'
            WHEN expired < 120 THEN 'partial' ELSE 'dropped' END AS class
FROM k
