-- Clean bars: keyed rows, identical rows once, keys with conflicting versions dropped.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), versions AS (
    SELECT DISTINCT * FROM keyed
)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
