-- Traded symbols against listed ones, per exchange.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), listed AS (
    SELECT DISTINCT xchange, symbol FROM symbol_lists WHERE symbol IS NOT NULL
), traded AS (
    SELECT xchange, symbol, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM clean GROUP BY xchange, symbol
)
SELECT coalesce(l.xchange, t.xchange) AS xchange, coalesce(l.symbol, t.symbol) AS symbol,
       l.symbol IS NOT NULL AS listed, CAST(coalesce(t.bar_count, 0) AS BIGINT) AS bar_count,
       t.first_date, t.last_date
FROM listed l FULL OUTER JOIN traded t ON l.xchange = t.xchange AND l.symbol = t.symbol
