-- Top 3 URLs per window of the lateness-aware counts; ties by url.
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
), c AS (
  SELECT e, url, count(*) AS cnt FROM pairs WHERE w IS NULL OR e - 1000 + 60000000 > w GROUP BY e, url
), r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rk FROM c)
SELECT to_timestamp(e / 1000000) AS window_end, rk::BIGINT AS rank, url, cnt FROM r WHERE rk <= 3
