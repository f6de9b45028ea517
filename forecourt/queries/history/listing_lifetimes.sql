SELECT *,
       ((epoch_us(coalesce(gone_at, last_listed)) - epoch_us(first_listed)) // 86400000000)::INTEGER
           AS days_listed
FROM (
    SELECT url,
           min(listed_from) AS first_listed,
           max(last_listed) AS last_listed,
           count(DISTINCT search_url) AS searches,
           CASE WHEN count(gone_at) = count(*) THEN max(gone_at) END AS gone_at
    FROM offer_status_history
    GROUP BY url
)
