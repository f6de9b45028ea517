SELECT search_url,
       date_trunc('week', run_ts)::DATE AS week_start,
       count(*) FILTER (event = 'run') AS runs,
       count(DISTINCT url) FILTER (event = 'listed') AS listed,
       count(*) FILTER (event = 'appeared') AS appeared,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'vanished') AS vanished
FROM (
    SELECT search_url, run_ts, NULL AS url, 'run' AS event FROM search_runs
    UNION ALL
    SELECT search_url, run_ts, url, 'listed' FROM search_links
    UNION ALL
    SELECT search_url, listed_from, url, if(spell_no = 1, 'appeared', 'returned')
    FROM offer_status_history
    UNION ALL
    SELECT search_url, gone_at, url, 'vanished' FROM offer_status_history WHERE gone_at IS NOT NULL
)
GROUP BY 1, 2
