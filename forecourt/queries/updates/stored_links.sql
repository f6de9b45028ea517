SELECT search_url, run_ts, page_no, link_no, url
FROM search_links SEMI JOIN offers USING (url)
