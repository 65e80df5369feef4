-- Weekly, monthly and yearly bars of every symbol.
WITH clean AS (
    SELECT xchange, symbol, trade_date, min(open) AS open, min(high) AS high, min(low) AS low,
           min(close) AS close, min(volume) AS volume
    FROM (SELECT DISTINCT symbol, trade_date, open, high, low, close, volume, xchange FROM bars
          WHERE trade_date IS NOT NULL AND symbol IS NOT NULL)
    GROUP BY xchange, symbol, trade_date HAVING count(*) = 1
), dated AS (
    SELECT *, unnest(['week', 'month', 'year']) AS period FROM clean
), placed AS (
    SELECT *, CAST(date_trunc(period, trade_date) AS DATE) AS period_start FROM dated
), ends AS (
    SELECT xchange, symbol, period, period_start, min(trade_date) AS first_date, max(trade_date) AS last_date,
           max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
    FROM placed GROUP BY ALL
)
SELECT e.xchange, e.symbol, e.period, e.period_start, f.open, e.high, e.low, l.close, e.volume, e.bar_count
FROM ends e
JOIN clean f ON f.xchange = e.xchange AND f.symbol = e.symbol AND f.trade_date = e.first_date
JOIN clean l ON l.xchange = e.xchange AND l.symbol = e.symbol AND l.trade_date = e.last_date
