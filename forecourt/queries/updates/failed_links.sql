SELECT search_url, run_ts, url, links
FROM run_listings ANTI JOIN run_touches USING (url, turn)
