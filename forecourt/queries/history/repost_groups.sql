WITH RECURSIVE marks AS (
    SELECT DISTINCT url, pair.label AS label,
           translate(regexp_replace(pair.value, '^ +| +$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS mark
    FROM (SELECT url, unnest(attributes) AS pair FROM offers WHERE url IS NOT NULL)
    WHERE pair.label IN ('VIN', 'Numer rejestracyjny') AND regexp_matches(pair.value, '[0-9]')
),
reached (url, other_url) AS (
    SELECT url, url FROM all_urls
    UNION
    SELECT reached.url, far.url
    FROM reached
    JOIN marks near ON near.url = reached.other_url
    JOIN marks far ON far.label = near.label AND far.mark = near.mark
)
SELECT reached.url,
       min(other_url) AS car_url,
       count(DISTINCT other_url) AS url_count,
       min(first_seen) AS car_first_seen
FROM reached JOIN offers ON offers.url = reached.other_url
GROUP BY reached.url
