-- Trading days per exchange: dates with at least one clean bar of volume above 0.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
)
SELECT DISTINCT xchange, trade_date FROM clean WHERE volume > 0
ORDER BY xchange, trade_date DESC
