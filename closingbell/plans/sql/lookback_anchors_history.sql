-- Look-back anchors for every exchange and every one of its trading days.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), cal AS (
    SELECT DISTINCT xchange, trade_date FROM clean WHERE volume > 0
)
SELECT c.xchange, c.trade_date, c.trade_date - 370 AS horizon_start,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 1), c.trade_date - 1) AS anchor_1,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 9), c.trade_date - 9) AS anchor_9,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 29), c.trade_date - 29) AS anchor_29,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 49), c.trade_date - 49) AS anchor_49,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 199), c.trade_date - 199) AS anchor_199,
       coalesce(max(p.trade_date) FILTER (WHERE p.trade_date <= c.trade_date - 365), c.trade_date - 365) AS anchor_365
FROM cal c JOIN cal p
  ON p.xchange = c.xchange AND p.trade_date BETWEEN c.trade_date - 370 AND c.trade_date
GROUP BY c.xchange, c.trade_date
