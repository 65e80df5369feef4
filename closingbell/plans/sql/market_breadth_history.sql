-- Rises, falls, new highs and new lows per exchange and trading day, with the advance-decline line.
WITH moves AS (
    SELECT xchange, trade_date, sign(close - prev_close) AS move FROM (@prev_close_history)
), signals AS (@price_signals_history), days AS (
    SELECT c.xchange, c.trade_date,
           (SELECT count(*) FROM moves m WHERE m.xchange = c.xchange AND m.trade_date = c.trade_date AND move = 1) AS advances,
           (SELECT count(*) FROM moves m WHERE m.xchange = c.xchange AND m.trade_date = c.trade_date AND move = -1) AS declines,
           (SELECT count(*) FROM moves m WHERE m.xchange = c.xchange AND m.trade_date = c.trade_date AND move = 0) AS unchanged,
           (SELECT count(*) FROM signals s WHERE s.xchange = c.xchange AND s.trade_date = c.trade_date AND signal = 'new_high') AS new_highs,
           (SELECT count(*) FROM signals s WHERE s.xchange = c.xchange AND s.trade_date = c.trade_date AND signal = 'new_low') AS new_lows
    FROM (@trading_calendar) c
)
SELECT *, CAST(sum(advances - declines) OVER (PARTITION BY xchange ORDER BY trade_date) AS BIGINT) AS ad_line FROM days
