SELECT labelled_records.* EXCLUDE (attributes), coalesce(others.pairs, []) AS attributes
FROM labelled_records
LEFT JOIN (
    SELECT scrape_id, list({'label': label, 'value': value} ORDER BY label) AS pairs
    FROM winning_pairs
    WHERE label NOT IN (SELECT label FROM source_labels)
    GROUP BY scrape_id
) others USING (scrape_id)
WHERE url IS NOT NULL AND len(labelled_records.attributes) > 0
