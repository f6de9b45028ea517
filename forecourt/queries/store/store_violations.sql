SELECT row_id, 'no_url' AS problem, url FROM offers WHERE coalesce(url, '') = ''
UNION ALL SELECT row_id, 'no_search', url FROM offers WHERE coalesce(search_url, '') = ''
UNION ALL SELECT row_id, 'no_state', url FROM offers WHERE is_active IS NULL
UNION ALL SELECT row_id, 'no_time', url FROM offers WHERE first_seen IS NULL OR last_seen IS NULL
UNION ALL SELECT row_id, 'times_reversed', url FROM offers WHERE first_seen > last_seen
