-- Exchange days whose statistics snapshot is not stored or not exported, wholly or in part.
WITH due AS (
    SELECT xchange, trade_date, symbol FROM (@prev_close_history)
), kept AS (
    SELECT DISTINCT xchange, trade_date, symbol FROM stored_stats s
    WHERE version = (SELECT max(version) FROM stored_stats v WHERE v.xchange = s.xchange AND v.trade_date = s.trade_date)
), sent AS (
    SELECT DISTINCT xchange, trade_date, symbol FROM exported_stats
), days AS (
    SELECT xchange, trade_date, count(*) AS expected_rows,
           count(*) FILTER (WHERE (xchange, trade_date, symbol) NOT IN (SELECT (xchange, trade_date, symbol) FROM kept)) AS unstored,
           count(*) FILTER (WHERE (xchange, trade_date, symbol) NOT IN (SELECT (xchange, trade_date, symbol) FROM sent)) AS unsent
    FROM due GROUP BY ALL
), counted AS (
    SELECT d.*, coalesce(k.n, 0) AS stored_rows, coalesce(s.n, 0) AS exported_rows
    FROM days d LEFT JOIN (SELECT xchange, trade_date, count(*) AS n FROM kept GROUP BY ALL) k USING (xchange, trade_date)
    LEFT JOIN (SELECT xchange, trade_date, count(*) AS n FROM sent GROUP BY ALL) s USING (xchange, trade_date)
)
SELECT xchange, trade_date,
       CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN unstored > 0 THEN 'partly_stored'
            WHEN exported_rows = 0 THEN 'not_exported' WHEN unsent > 0 THEN 'partly_exported' END AS status,
       expected_rows, stored_rows, exported_rows
FROM counted WHERE status IS NOT NULL
