-- Successes with the bursts of their account whose last failure lies up to ten minutes before.
SELECT s.seq, s.user_id, s.ts, s.ip, count(*) AS bursts, sum(a.fail_count)::BIGINT AS failures
FROM (SELECT DISTINCT * FROM login_events WHERE event_type = 'success' AND ts IS NOT NULL) s
JOIN {login_fail_bursts} a ON a.user_id = s.user_id AND s.ts > a.last_fail_ts AND s.ts <= a.last_fail_ts + INTERVAL 10 MINUTE
GROUP BY ALL
