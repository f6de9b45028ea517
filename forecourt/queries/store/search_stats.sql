SELECT search_url,
       count(*) AS total_offers,
       count(*) FILTER (is_active) AS active_offers,
       count(*) FILTER (NOT is_active) AS inactive_offers,
       count(DISTINCT url) AS urls,
       count(DISTINCT url) FILTER (is_shared) AS shared_urls,
       max(last_seen) AS last_seen
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM urls_by_search other
        WHERE other.url = own.url AND other.search_url IS DISTINCT FROM own.search_url
    ) AS is_shared
    FROM offers own
)
GROUP BY search_url
