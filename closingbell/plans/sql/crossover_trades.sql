-- Buying at every upward crossing of the averages and selling at the next downward one.
WITH opens AS (
    SELECT xchange, symbol, trade_date, open FROM (@dedupe_bars) WHERE volume > 0 AND open > 0
), crossings AS (
    SELECT * FROM (@price_signals_history) WHERE signal IN ('cross_up', 'cross_down')
), pairs AS (
    SELECT b.xchange, b.symbol, b.trade_date AS signal_date, min(s.trade_date) AS sell_date
    FROM crossings b LEFT JOIN crossings s
      ON s.xchange = b.xchange AND s.symbol = b.symbol AND s.trade_date > b.trade_date AND s.signal = 'cross_down'
    WHERE b.signal = 'cross_up' GROUP BY ALL
), dates AS (
    SELECT p.*, min(o.trade_date) AS entry_date, min(o.trade_date) FILTER (WHERE o.trade_date > p.sell_date) AS exit_date
    FROM pairs p JOIN opens o ON o.xchange = p.xchange AND o.symbol = p.symbol AND o.trade_date > p.signal_date
    GROUP BY ALL
)
SELECT d.xchange, d.symbol, signal_date, entry_date, i.open AS entry_price, exit_date, x.open AS exit_price,
       CAST(x.open - i.open AS DOUBLE) * 100 / CAST(i.open AS DOUBLE) AS return_pct
FROM dates d JOIN opens i ON i.xchange = d.xchange AND i.symbol = d.symbol AND i.trade_date = d.entry_date
LEFT JOIN opens x ON x.xchange = d.xchange AND x.symbol = d.symbol AND x.trade_date = d.exit_date
