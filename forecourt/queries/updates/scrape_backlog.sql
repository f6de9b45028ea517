SELECT url,
       min(run_ts) AS first_listed,
       max(run_ts) AS last_listed,
       count(*) AS runs,
       (SELECT count(DISTINCT scrape_id) FROM scraped_offers WHERE url = run_listings.url)
           AS failed_tries,
       bool_or(is_latest) AS still_listed
FROM run_listings ANTI JOIN offers USING (url) ANTI JOIN offers_from_records USING (url)
GROUP BY url
