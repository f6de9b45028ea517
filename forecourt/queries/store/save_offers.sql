SELECT row_id,
       row_number() OVER (ORDER BY last_seen DESC NULLS LAST, url NULLS LAST, row_id) AS place,
       url, first_seen, last_seen, is_active, search_url
FROM offers
