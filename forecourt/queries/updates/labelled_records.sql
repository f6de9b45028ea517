-- Each try once, with the last value of every source label as a column.
SELECT scrape_id, url, search_url, run_ts,
    list_filter(attributes, lambda p: p.label = 'Tytuł')[-1].value AS title,
    list_filter(attributes, lambda p: p.label = 'Cena')[-1].value AS price_raw,
    list_filter(attributes, lambda p: p.label = 'Waluta')[-1].value AS currency,
    list_filter(attributes, lambda p: p.label = 'Marka pojazdu')[-1].value AS brand,
    list_filter(attributes, lambda p: p.label = 'Model pojazdu')[-1].value AS model,
    list_filter(attributes, lambda p: p.label = 'Rok produkcji')[-1].value AS year_raw,
    list_filter(attributes, lambda p: p.label = 'Przebieg')[-1].value AS mileage_raw,
    list_filter(attributes, lambda p: p.label = 'Pojemność skokowa')[-1].value AS engine_capacity_raw,
    list_filter(attributes, lambda p: p.label = 'Moc')[-1].value AS power_raw,
    list_filter(attributes, lambda p: p.label = 'Rodzaj paliwa')[-1].value AS fuel,
    list_filter(attributes, lambda p: p.label = 'Skrzynia biegów')[-1].value AS gearbox,
    list_filter(attributes, lambda p: p.label = 'Typ nadwozia')[-1].value AS body,
    list_filter(attributes, lambda p: p.label = 'Lokalizacja')[-1].value AS location,
    list_filter(attributes, lambda p: p.label = 'Opis')[-1].value AS description,
    list_filter(attributes, lambda p: p.label = 'Szczegóły ceny')[-1].value AS price_details,
    attributes
FROM (SELECT DISTINCT * FROM scraped_offers)
