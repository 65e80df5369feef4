-- Statistics values that differ between two consecutive stored versions of a snapshot.
WITH stored AS (
    SELECT DISTINCT * FROM stored_stats
), versions AS (
    SELECT xchange, trade_date, version,
           lag(version) OVER (PARTITION BY xchange, trade_date ORDER BY version) AS old_version
    FROM (SELECT DISTINCT xchange, trade_date, version FROM stored)
), pairs AS (
    SELECT * FROM versions WHERE old_version IS NOT NULL
), cells AS (
    SELECT xchange, trade_date, version, symbol, unnest([
        {'c': 'prev_close', 'v': CAST(prev_close AS DECIMAL(21,2))},
        {'c': 'open', 'v': CAST(open AS DECIMAL(21,2))},
        {'c': 'close', 'v': CAST(close AS DECIMAL(21,2))},
        {'c': 'day_low', 'v': CAST(day_low AS DECIMAL(21,2))},
        {'c': 'day_high', 'v': CAST(day_high AS DECIMAL(21,2))},
        {'c': 'volume', 'v': CAST(volume AS DECIMAL(21,2))},
        {'c': 'low_52w', 'v': CAST(low_52w AS DECIMAL(21,2))},
        {'c': 'high_52w', 'v': CAST(high_52w AS DECIMAL(21,2))},
        {'c': 'avg_volume_30d', 'v': CAST(avg_volume_30d AS DECIMAL(21,2))},
        {'c': 'avg_volume_10d', 'v': CAST(avg_volume_10d AS DECIMAL(21,2))},
        {'c': 'change_52w_pct', 'v': CAST(change_52w_pct AS DECIMAL(21,2))},
        {'c': 'moving_avg_200d', 'v': CAST(moving_avg_200d AS DECIMAL(21,2))},
        {'c': 'moving_avg_50d', 'v': CAST(moving_avg_50d AS DECIMAL(21,2))}
    ]) AS e FROM stored
), newer AS (
    SELECT p.*, s.symbol FROM pairs p JOIN stored s USING (xchange, trade_date, version)
), older AS (
    SELECT p.*, s.symbol FROM pairs p JOIN stored s
    ON s.xchange = p.xchange AND s.trade_date = p.trade_date AND s.version = p.old_version
)
SELECT p.xchange, p.trade_date, p.old_version, p.version, n.symbol, 'changed' AS change,
       n.e.c AS column_name, o.e.v AS old_value, n.e.v AS new_value
FROM pairs p
JOIN cells n ON n.xchange = p.xchange AND n.trade_date = p.trade_date AND n.version = p.version
JOIN cells o ON o.xchange = p.xchange AND o.trade_date = p.trade_date AND o.version = p.old_version
            AND o.symbol IS NOT DISTINCT FROM n.symbol AND o.e.c = n.e.c
WHERE o.e.v IS DISTINCT FROM n.e.v
UNION ALL
SELECT xchange, trade_date, old_version, version, symbol, 'added', 'all', NULL, NULL
FROM (SELECT xchange, trade_date, old_version, version, symbol FROM newer
      EXCEPT SELECT xchange, trade_date, old_version, version, symbol FROM older)
UNION ALL
SELECT xchange, trade_date, old_version, version, symbol, 'removed', 'all', NULL, NULL
FROM (SELECT xchange, trade_date, old_version, version, symbol FROM older
      EXCEPT SELECT xchange, trade_date, old_version, version, symbol FROM newer)
