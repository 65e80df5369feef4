-- New 52-week highs and lows, and crossings of the 50- and 200-day averages, for every traded bar.
WITH active AS (
    SELECT * FROM (@dedupe_bars) WHERE volume > 0
), averages AS (@moving_averages_history), anchors AS (@lookback_anchors_history), earlier AS (
    SELECT b.xchange, b.symbol, b.trade_date, b.close, b.high, b.low, max(e.high) AS highest, min(e.low) AS lowest
    FROM active b JOIN anchors a USING (xchange, trade_date)
    LEFT JOIN active e ON e.xchange = b.xchange AND e.symbol = b.symbol
                      AND e.trade_date >= a.anchor_365 AND e.trade_date < b.trade_date
    GROUP BY ALL
), sides AS (
    SELECT e.*, CASE WHEN moving_avg_50d > moving_avg_200d THEN 1 WHEN moving_avg_50d < moving_avg_200d THEN -1 END AS side
    FROM earlier e JOIN averages USING (xchange, symbol, trade_date)
), turns AS (
    SELECT xchange, symbol, trade_date, side,
           lag(side) OVER (PARTITION BY xchange, symbol ORDER BY trade_date) AS before
    FROM sides WHERE side IS NOT NULL
)
SELECT xchange, symbol, trade_date, 'new_high' AS signal, close FROM sides WHERE high > highest
UNION ALL
SELECT xchange, symbol, trade_date, 'new_low', close FROM sides WHERE low < lowest
UNION ALL
SELECT t.xchange, t.symbol, t.trade_date, CASE WHEN t.side = 1 THEN 'cross_up' ELSE 'cross_down' END, s.close
FROM turns t JOIN sides s USING (xchange, symbol, trade_date) WHERE t.side <> t.before
