-- Each stored row with the size of its URL's group and its rank in it, best first.
SELECT *,
       count(*) OVER (PARTITION BY url) AS copies,
       row_number() OVER (
           PARTITION BY url ORDER BY is_active DESC NULLS LAST, last_seen DESC NULLS LAST, row_id
       ) AS copy_rank
FROM offers
