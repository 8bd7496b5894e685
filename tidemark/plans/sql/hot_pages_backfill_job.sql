-- Places of the top three URLs that differ once every request counts, with what was published.
WITH corrected AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank, url, cnt
  FROM {url_view_counts} QUALIFY rank <= 3
)
SELECT window_end, rank, c.url, c.cnt, p.url AS old_url, p.cnt AS old_cnt
FROM corrected c LEFT JOIN {hot_pages} p USING (window_end, rank)
WHERE p.url IS DISTINCT FROM c.url OR p.cnt IS DISTINCT FROM c.cnt
