-- The default watchlist. A name belongs to the first slot whose pattern it matches.
SELECT * FROM (VALUES
    (1, 'Rabat', '^[\pZ\t-\r\x85]*rabat[\pZ\t-\r\x85]*$'),
    (2, 'Casablanca', 'casablanca'),
    (3, 'Marrakesh', 'marrake')
) AS listed (slot, home_name, pattern)
