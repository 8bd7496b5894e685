-- Per channel of the first install: users who installed, and those whose last event is an install.
WITH e AS (SELECT * FROM market_events WHERE behavior IN ('install', 'uninstall') AND ts IS NOT NULL),
f AS (SELECT user_id, channel FROM e WHERE behavior = 'install' QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1),
l AS (SELECT user_id, behavior FROM e QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1)
SELECT channel, count(*) AS installers, count(*) FILTER (behavior = 'install') AS retained,
       count(*) FILTER (behavior = 'install') / count(*) AS retention
FROM f JOIN l USING (user_id) GROUP BY channel
