WITH sets AS (
    SELECT search_url, url, count(*) OVER (PARTITION BY search_url) AS size
    FROM (SELECT DISTINCT search_url, url FROM search_links WHERE url IS NOT NULL)
)
SELECT a.search_url AS search_a, b.search_url AS search_b, a.size AS urls_a, b.size AS urls_b,
       count(*) AS shared_urls,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) / least(a.size, b.size) AS containment
FROM sets a JOIN sets b ON a.url = b.url AND a.search_url < b.search_url
GROUP BY 1, 2, 3, 4
