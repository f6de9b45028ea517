-- The site's labels of the text columns, in table order.
SELECT unnest([
    'Tytuł', 'Cena', 'Waluta', 'Marka pojazdu', 'Model pojazdu', 'Rok produkcji', 'Przebieg',
    'Pojemność skokowa', 'Moc', 'Rodzaj paliwa', 'Skrzynia biegów', 'Typ nadwozia',
    'Lokalizacja', 'Opis', 'Szczegóły ceny'
]) AS label, unnest(range(1, 16)) AS label_no
