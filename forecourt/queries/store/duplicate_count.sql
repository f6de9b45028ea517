SELECT count(*) AS removable_rows FROM ranked_copies WHERE copy_rank > 1
