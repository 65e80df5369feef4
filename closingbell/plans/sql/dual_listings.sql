-- Symbols with clean traded bars on two or more exchanges.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), pairs AS (
    SELECT DISTINCT symbol, xchange FROM clean WHERE volume > 0
)
SELECT symbol, CAST(count(*) AS INTEGER) AS exchange_count, list_sort(list(xchange)) AS exchanges
FROM pairs GROUP BY symbol HAVING count(*) >= 2
