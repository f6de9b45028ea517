SELECT row_id, url, is_active, last_seen, copies, copy_rank > 1 AS would_remove
FROM ranked_copies
WHERE copies > 1
