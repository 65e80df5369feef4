-- Bar keys held by more than one row, with the number of distinct versions.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), rows_per_key AS (
    SELECT xchange, symbol, trade_date, count(*) AS row_count
    FROM keyed GROUP BY xchange, symbol, trade_date
), versions_per_key AS (
    SELECT xchange, symbol, trade_date, count(*) AS versions
    FROM (SELECT DISTINCT * FROM keyed) GROUP BY xchange, symbol, trade_date
)
SELECT r.xchange, r.symbol, r.trade_date,
       CAST(r.row_count AS BIGINT) AS row_count, CAST(v.versions AS BIGINT) AS versions
FROM rows_per_key r JOIN versions_per_key v USING (xchange, symbol, trade_date)
WHERE r.row_count > 1
