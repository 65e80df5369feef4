-- Volatility, beta and largest fall over 52 weeks for each row of the latest statistics snapshot.
WITH snapshot AS (
    SELECT s.xchange, s.trade_date, s.symbol, a.anchor_365
    FROM (@daily_statistics) s JOIN (@lookback_anchors_history) a USING (xchange, trade_date)
), changes AS (
    SELECT xchange, symbol, trade_date, CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS change
    FROM (@prev_close_history) WHERE close > 0 AND prev_close > 0
), market AS (
    SELECT xchange, trade_date, avg(change) AS market FROM changes GROUP BY ALL
), figures AS (
    SELECT s.xchange, s.symbol, count(*) AS n, stddev_samp(change) AS deviation, covar_samp(change, market) AS shared,
           var_samp(market) AS spread, min(market) < max(market) AS moved
    FROM snapshot s JOIN changes c ON c.xchange = s.xchange AND c.symbol = s.symbol
                                  AND c.trade_date > s.anchor_365 AND c.trade_date <= s.trade_date
    JOIN market m ON m.xchange = c.xchange AND m.trade_date = c.trade_date
    GROUP BY ALL
), closes AS (
    SELECT s.xchange, s.symbol, b.trade_date, CAST(b.close AS DOUBLE) AS close
    FROM snapshot s JOIN (@dedupe_bars) b ON b.xchange = s.xchange AND b.symbol = s.symbol AND b.volume > 0 AND b.close > 0
                                         AND b.trade_date BETWEEN s.anchor_365 AND s.trade_date
), falls AS (
    SELECT p.xchange, p.symbol, max(100 * (p.close - q.close) / p.close) AS fall
    FROM closes p JOIN closes q ON q.xchange = p.xchange AND q.symbol = p.symbol AND q.trade_date > p.trade_date
    GROUP BY ALL
)
SELECT s.xchange, s.trade_date, s.symbol, coalesce(n, 0) AS return_days, CASE WHEN n >= 2 THEN deviation END AS volatility_52w,
       CASE WHEN n >= 2 AND moved THEN shared / spread END AS beta_52w, greatest(coalesce(fall, 0), 0) AS max_drawdown_pct
FROM snapshot s LEFT JOIN figures USING (xchange, symbol) LEFT JOIN falls USING (xchange, symbol)
