-- The five monthly reports of every distinct valid monthly run request.
WITH known AS (
    SELECT DISTINCT xchange FROM bars
), norm AS (
    SELECT request_id, period, requested_at,
           CASE WHEN lower(trim(job)) IN ('daily', 'monthly') THEN lower(trim(job)) END AS job_kind,
           upper(trim(xchange)) AS ex
    FROM run_requests
), checked AS (
    SELECT n.request_id, n.job_kind, k.xchange AS exchange,
           CASE WHEN n.job_kind = 'daily' THEN
                CASE WHEN n.period = ' ' THEN CAST(n.requested_at AS DATE)
                     WHEN regexp_full_match(n.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(n.period AS DATE)
                END
           END AS trade_date,
           CASE WHEN n.job_kind = 'monthly' AND regexp_full_match(n.period, '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN n.period END AS month
    FROM norm n LEFT JOIN known k ON k.xchange = n.ex
), validated AS (
    SELECT request_id, job_kind, exchange, trade_date, month,
           CASE WHEN job_kind IS NULL THEN 'job'
                WHEN exchange IS NULL THEN 'exchange'
                WHEN trade_date IS NULL AND month IS NULL THEN 'period' END AS reason
    FROM checked
), runs AS (
    SELECT job_kind, exchange, trade_date, month, min(request_id) AS first_request_id,
           CAST(count(*) AS BIGINT) AS requests
    FROM validated WHERE reason IS NULL
    GROUP BY job_kind, exchange, trade_date, month
), keyed AS (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange
    FROM bars WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
), clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed)
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1
), mb AS (
    SELECT c.*, strftime(c.trade_date, '%Y-%m') AS month FROM clean c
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
SELECT * FROM (
SELECT 'high_change_month' AS report, xchange, month, rank, symbol, change_pct,
       CAST(NULL AS BIGINT) AS total_volume, CAST(NULL AS DATE) AS trade_date,
       CAST(NULL AS DECIMAL(9,2)) AS open, CAST(NULL AS DECIMAL(9,2)) AS close,
       CAST(NULL AS DECIMAL(5,2)) AS prcchgpct FROM high_change_month
UNION ALL
SELECT 'low_change_month', xchange, month, rank, symbol, change_pct, NULL, NULL, NULL, NULL, NULL FROM low_change_month
UNION ALL
SELECT 'high_volume', xchange, month, rank, symbol, NULL, total_volume, NULL, NULL, NULL, NULL FROM high_volume
UNION ALL
SELECT 'low_volume', xchange, month, rank, symbol, NULL, total_volume, NULL, NULL, NULL, NULL FROM low_volume
UNION ALL
SELECT 'high_change_day', xchange, month, rank, symbol, NULL, NULL, trade_date, open, close, prcchgpct FROM high_change_day
) WHERE (xchange, month) IN (SELECT exchange, month FROM runs WHERE job_kind = 'monthly')
