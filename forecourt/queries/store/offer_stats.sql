SELECT count(*) AS total_offers,
       count(*) FILTER (is_active) AS active_offers,
       count(*) FILTER (NOT is_active) AS inactive_offers,
       count(DISTINCT search_url) AS search_urls
FROM offers
