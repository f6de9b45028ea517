SELECT search_url, search_runs.run_ts, is_complete, total_found,
       coalesce(sum(copies) FILTER (since = turn), 0)::BIGINT AS new_offers,
       coalesce(any_value(failed), 0)::BIGINT AS failed_scrapes,
       coalesce(sum(copies) FILTER (listed), 0)::BIGINT AS updated_offers,
       updated_offers - new_offers AS refreshed_offers,
       count(*) FILTER (NOT listed) AS inactive_offers,
       count(*) FILTER (NOT listed AND was_active) AS newly_inactive
FROM search_runs
LEFT JOIN (
    SELECT search_url, run_ts, sum(links) AS failed FROM failed_links GROUP BY ALL
) USING (search_url, run_ts)
LEFT JOIN run_touches USING (turn)
GROUP BY search_url, search_runs.run_ts, is_complete, total_found
