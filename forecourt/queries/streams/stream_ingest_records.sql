SELECT scrape_id,
       CASE WHEN coalesce(len(attributes), 0) = 0 THEN 'failed'
            WHEN url IS NULL THEN 'no_url'
            WHEN attributes = [{'label': 'Lokalizacja', 'value': 'Nieznana'}]
                THEN 'empty_extraction'
            ELSE 'ok' END AS status,
       * EXCLUDE (scrape_id, attributes)
FROM labelled_records
