-- Stored rows that break a basic rule, with the first rule broken.
SELECT * FROM (
    SELECT symbol, trade_date, open, high, low, close, volume, xchange,
           CASE
               WHEN trade_date IS NULL THEN 'no_date'
               WHEN symbol IS NULL THEN 'no_symbol'
               WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
               WHEN volume IS NULL THEN 'null_volume'
               WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 THEN 'negative'
               WHEN low > high OR open < low OR open > high OR close < low OR close > high THEN 'range'
           END AS reason
    FROM bars
) WHERE reason IS NOT NULL
