SELECT DISTINCT url FROM offers WHERE url IS NOT NULL
