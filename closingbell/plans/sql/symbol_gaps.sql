-- Runs of an exchange's trading days that a symbol skipped between two of its traded bars.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), active AS (
    SELECT xchange, symbol, trade_date FROM clean WHERE volume > 0
), cal AS (
    SELECT xchange, trade_date,
           row_number() OVER (PARTITION BY xchange ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT xchange, trade_date FROM active)
), gaps AS (
    SELECT a.xchange, a.symbol, c.day_no,
           lag(c.day_no) OVER (PARTITION BY a.xchange, a.symbol ORDER BY c.day_no) AS prev_no
    FROM active a JOIN cal c USING (xchange, trade_date)
)
SELECT g.xchange, g.symbol, f.trade_date AS first_missing, l.trade_date AS last_missing,
       CAST(g.day_no - g.prev_no - 1 AS BIGINT) AS missing_days
FROM gaps g
JOIN cal f ON f.xchange = g.xchange AND f.day_no = g.prev_no + 1
JOIN cal l ON l.xchange = g.xchange AND l.day_no = g.day_no - 1
WHERE g.day_no - g.prev_no > 1
