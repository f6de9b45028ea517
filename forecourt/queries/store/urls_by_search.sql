SELECT DISTINCT search_url, url FROM offers WHERE search_url IS NOT NULL AND url IS NOT NULL
