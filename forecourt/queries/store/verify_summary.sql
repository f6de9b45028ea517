SELECT count(*) AS total_offers,
       count(*) FILTER (copies > 1) AS duplicate_entries,
       count(DISTINCT url) FILTER (copies > 1) AS duplicated_urls,
       total_offers - duplicate_entries + duplicated_urls AS unique_urls
FROM ranked_copies
