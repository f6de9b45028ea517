SELECT row_id, nullif(url, '') AS url, first_seen, last_seen, is_active,
       nullif(COLUMNS(* EXCLUDE (row_id, url, first_seen, last_seen, is_active)), '')
FROM active_offers
