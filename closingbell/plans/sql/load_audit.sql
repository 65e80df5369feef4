-- Per spool file: lines, empty lines, quarantined lines, bar lines and dates covered.
WITH split AS (
    SELECT source_file, line_no, xchange, arrived_at, line, string_split(line, ',') AS f
    FROM spool_lines WHERE line <> ''
), fields AS (
    SELECT source_file, line_no, xchange, arrived_at, line,
           CASE WHEN f[1] IN ('', '*') THEN NULL ELSE f[1] END AS symbol,
           CASE WHEN f[2] IN ('', '*') THEN NULL ELSE f[2] END AS tdate,
           CASE WHEN f[3] IN ('', '*') THEN NULL ELSE f[3] END AS open_t,
           CASE WHEN f[4] IN ('', '*') THEN NULL ELSE f[4] END AS high_t,
           CASE WHEN f[5] IN ('', '*') THEN NULL ELSE f[5] END AS low_t,
           CASE WHEN f[6] IN ('', '*') THEN NULL ELSE f[6] END AS close_t,
           CASE WHEN f[7] IN ('', '*') THEN NULL ELSE f[7] END AS volume_t
    FROM split
), parsed AS (
    SELECT source_file, line_no, xchange, arrived_at, line, symbol, tdate,
           CASE WHEN regexp_full_match(rtrim(left(tdate, 11)), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                THEN CAST(try_strptime(rtrim(left(tdate, 11)), '%d-%b-%Y') AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(open_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(open_t AS DECIMAL(38,18)), 2) AS DECIMAL(9,2)) END AS open,
           CASE WHEN regexp_full_match(high_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(high_t AS DECIMAL(38,18)), 2) AS DECIMAL(9,2)) END AS high,
           CASE WHEN regexp_full_match(low_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(low_t AS DECIMAL(38,18)), 2) AS DECIMAL(9,2)) END AS low,
           CASE WHEN regexp_full_match(close_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(close_t AS DECIMAL(38,18)), 2) AS DECIMAL(9,2)) END AS close,
           CASE WHEN regexp_full_match(volume_t, '[+-]?[0-9]+') THEN TRY_CAST(volume_t AS BIGINT) END AS volume
    FROM fields
), files AS (
    SELECT source_file, any_value(xchange) AS xchange, min(arrived_at) AS arrived_at,
           count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines
    FROM spool_lines GROUP BY source_file
), per_file AS (
    SELECT source_file,
           count(*) FILTER (WHERE trade_date IS NULL OR symbol IS NULL) AS quarantined,
           count(*) FILTER (WHERE trade_date IS NOT NULL AND symbol IS NOT NULL) AS bar_lines,
           min(trade_date) FILTER (WHERE symbol IS NOT NULL) AS first_trade_date,
           max(trade_date) FILTER (WHERE symbol IS NOT NULL) AS last_trade_date
    FROM parsed GROUP BY source_file
)
SELECT f.source_file, f.xchange, f.arrived_at, CAST(f.lines AS BIGINT) AS lines,
       CAST(f.empty_lines AS BIGINT) AS empty_lines,
       CAST(coalesce(p.quarantined, 0) AS BIGINT) AS quarantined,
       CAST(coalesce(p.bar_lines, 0) AS BIGINT) AS bar_lines,
       p.first_trade_date, p.last_trade_date
FROM files f LEFT JOIN per_file p USING (source_file)
