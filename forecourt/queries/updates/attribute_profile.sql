SELECT label,
       label IN (SELECT label FROM source_labels) AS is_known,
       sum(records)::BIGINT AS record_count,
       record_count / (SELECT count(*) FROM labelled_records WHERE len(attributes) > 0)
           AS record_share,
       count(value) AS distinct_values,
       first(value ORDER BY records DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM (SELECT label, value, count(*) AS records FROM winning_pairs GROUP BY ALL)
GROUP BY label
