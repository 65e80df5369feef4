-- Look-back anchors of the busiest exchange on its latest trading day.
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
), cal AS (
    SELECT DISTINCT c.xchange, c.trade_date
    FROM clean c, params p
    WHERE c.volume > 0 AND c.xchange = p.x AND c.trade_date BETWEEN p.t - 370 AND p.t
)
SELECT p.x AS xchange, p.t AS trade_date, p.t - 370 AS horizon_start,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 1), p.t - 1) AS anchor_1,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 9), p.t - 9) AS anchor_9,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 29), p.t - 29) AS anchor_29,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 49), p.t - 49) AS anchor_49,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 199), p.t - 199) AS anchor_199,
       coalesce(max(c.trade_date) FILTER (WHERE c.trade_date <= p.t - 365), p.t - 365) AS anchor_365
FROM params p LEFT JOIN cal c ON TRUE
GROUP BY p.x, p.t
