SELECT ticker, company, '"' || company || '" AND stock' AS query, string_split(company, ' OR ') AS aliases
FROM ticker_universe
