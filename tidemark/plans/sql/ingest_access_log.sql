-- Access-log lines with at least 7 tokens and a valid dd/MM/yyyy:HH:mm:ss time in token 4.
WITH l AS (SELECT seq, value, string_split(value, ' ') AS tok FROM access_lines),
p AS (
  SELECT seq, tok[1] AS ip, tok[3] AS user_id, tok[6] AS method, tok[7] AS url,
         epoch_us(CASE WHEN regexp_matches(tok[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                       THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END) AS t,
         len(tok) AS n
  FROM l
), parsed AS (SELECT * FROM p WHERE n >= 7 AND t IS NOT NULL)
SELECT seq, ip, user_id, to_timestamp(t / 1000000) AS ts, method, url FROM parsed
