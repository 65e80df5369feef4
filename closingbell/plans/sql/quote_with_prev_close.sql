-- Latest bar of each symbol on the busiest exchange, with its close on the
-- exchange's previous trading day.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), busiest AS (
    SELECT xchange AS x FROM bars GROUP BY xchange ORDER BY count(*) DESC, xchange LIMIT 1
), params AS (
    SELECT x, (SELECT max(trade_date) FROM bars
               WHERE volume > 0 AND symbol IS NOT NULL AND xchange = x) AS t
    FROM busiest
), scope AS (
    SELECT c.* FROM clean c, params p
    WHERE c.volume > 0 AND c.xchange = p.x AND c.trade_date BETWEEN p.t - 370 AND p.t
), anchor AS (
    SELECT p.x, p.t, coalesce(max(s.trade_date) FILTER (WHERE s.trade_date <= p.t - 1), p.t - 1) AS a1
    FROM params p LEFT JOIN scope s ON TRUE GROUP BY p.x, p.t
)
SELECT d.xchange, d.trade_date, d.symbol, pv.close AS prev_close,
       d.open, d.high, d.low, d.close, d.volume
FROM anchor a
JOIN scope d ON d.trade_date = a.t
JOIN scope pv ON pv.trade_date = a.a1 AND pv.symbol = d.symbol
