-- Symbols listed more than once on one exchange, with their number of company spellings.
SELECT xchange, symbol, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT company) AS BIGINT) AS companies
FROM symbol_lists WHERE symbol IS NOT NULL
GROUP BY xchange, symbol HAVING count(*) > 1
