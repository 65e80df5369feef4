-- Ten lowest monthly changes (largest rises) in the latest month of the busiest exchange.
WITH keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), busiest AS (
    SELECT xchange AS x FROM bars GROUP BY xchange ORDER BY count(*) DESC, xchange LIMIT 1
), params AS (
    SELECT x, strftime((SELECT max(trade_date) FROM bars
                        WHERE volume > 0 AND symbol IS NOT NULL AND xchange = x), '%Y-%m') AS m
    FROM busiest
), mb AS (
    SELECT c.*, strftime(c.trade_date, '%Y-%m') AS month
    FROM clean c, params p
    WHERE c.xchange = p.x AND strftime(c.trade_date, '%Y-%m') = p.m
), bounds AS (
    SELECT xchange, month, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM mb GROUP BY xchange, month, symbol
), first_bar AS (
    SELECT b.xchange, b.month, b.symbol, m.* EXCLUDE (xchange, month, symbol)
    FROM bounds b JOIN mb m ON m.xchange = b.xchange AND m.symbol = b.symbol AND m.trade_date = b.first_date
), last_bar AS (
    SELECT b.xchange, b.month, b.symbol, m.* EXCLUDE (xchange, month, symbol)
    FROM bounds b JOIN mb m ON m.xchange = b.xchange AND m.symbol = b.symbol AND m.trade_date = b.last_date
), change AS (
    SELECT f.xchange, f.month, f.symbol,
           CAST(f.close * 100 AS BIGINT) AS f_c, CAST(l.close * 100 AS BIGINT) AS l_c
    FROM first_bar f JOIN last_bar l USING (xchange, month, symbol)
), change_pct AS (
    SELECT xchange, month, symbol,
           CASE WHEN f_c IS NULL OR f_c = 0 OR l_c IS NULL THEN NULL
                ELSE CAST(CAST(sign(f_c - l_c) * sign(f_c) * ((2 * abs(10000 * (f_c - l_c)) + abs(f_c)) // (2 * abs(f_c)))
                     AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) END AS change_pct,
           CASE WHEN f_c IS NULL OR f_c = 0 OR l_c IS NULL THEN NULL
                ELSE (100.0 * (f_c - l_c)) / f_c END AS change_exact
    FROM change
), volume AS (
    SELECT xchange, month, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM mb GROUP BY xchange, month, symbol
), gain AS (
    SELECT xchange, month, symbol, trade_date, open, close,
           CASE WHEN o_c IS NULL OR o_c = 0 OR c_c IS NULL THEN NULL
                WHEN (2 * abs(10000 * (c_c - o_c)) + abs(o_c)) // (2 * abs(o_c)) >= 100000 THEN NULL
                ELSE CAST(CAST(sign(c_c - o_c) * sign(o_c) * ((2 * abs(10000 * (c_c - o_c)) + abs(o_c)) // (2 * abs(o_c)))
                     AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS prcchgpct
    FROM (SELECT *, CAST(open * 100 AS BIGINT) AS o_c, CAST(close * 100 AS BIGINT) AS c_c FROM mb)
), high_change_month AS (
    SELECT xchange, month, CAST(row_number() OVER (PARTITION BY xchange, month
               ORDER BY change_exact DESC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, change_pct
    FROM change_pct QUALIFY rank <= 10
), low_change_month AS (
    SELECT xchange, month, CAST(row_number() OVER (PARTITION BY xchange, month
               ORDER BY change_exact ASC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, change_pct
    FROM change_pct QUALIFY rank <= 10
), high_volume AS (
    SELECT xchange, month, CAST(row_number() OVER (PARTITION BY xchange, month
               ORDER BY total_volume DESC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, total_volume
    FROM volume QUALIFY rank <= 10
), low_volume AS (
    SELECT xchange, month, CAST(row_number() OVER (PARTITION BY xchange, month
               ORDER BY total_volume ASC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, total_volume
    FROM volume QUALIFY rank <= 10
), high_change_day AS (
    SELECT xchange, month, CAST(row_number() OVER (PARTITION BY xchange, month
               ORDER BY prcchgpct DESC NULLS LAST, symbol, trade_date) AS INTEGER) AS rank,
           symbol, trade_date, open, close, prcchgpct
    FROM gain QUALIFY rank <= 10
)
SELECT * FROM low_change_month
