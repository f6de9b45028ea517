SELECT search_url, run_ts, page_no, link_no, url
FROM search_links ANTI JOIN offers USING (url)
WHERE url IS NOT NULL
