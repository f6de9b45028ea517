SELECT search_url, url,
       (row_number() OVER (PARTITION BY search_url, url ORDER BY min(run_ts)))::INTEGER AS spell_no,
       min(run_ts) AS listed_from,
       max(run_ts) AS last_listed,
       count(*) AS runs,
       gone_at
FROM closed_listings
GROUP BY search_url, url, gone_at
