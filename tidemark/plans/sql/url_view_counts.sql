-- GET requests per URL in 10 min windows sliding 5 s, by expanding each request into its 120 windows.
WITH l AS (SELECT seq, value, string_split(value, ' ') AS tok FROM access_lines),
p AS (
  SELECT seq, tok[1] AS ip, tok[3] AS user_id, tok[6] AS method, tok[7] AS url,
         epoch_us(CASE WHEN regexp_matches(tok[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                       THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END) AS t,
         len(tok) AS n
  FROM l
), parsed AS (SELECT * FROM p WHERE n >= 7 AND t IS NOT NULL), pairs AS (
  SELECT url, (t // 5000000 + i) * 5000000 AS e FROM parsed CROSS JOIN range(1, 121) r(i) WHERE method = 'GET'
)
SELECT to_timestamp(e / 1000000) AS window_end, url, count(*) AS cnt FROM pairs GROUP BY e, url
