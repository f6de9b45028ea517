SELECT url,
       CASE WHEN length(url) > 80 THEN left(url, 80) || '...' ELSE url END AS display_url,
       count(*) AS copies,
       min(first_seen) AS first_seen,
       max(last_seen) AS last_seen
FROM offers
WHERE url IS NOT NULL
GROUP BY url
HAVING count(*) > 1
