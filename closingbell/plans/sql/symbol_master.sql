-- Every exchange's symbol list stacked with its exchange code, duplicates kept.
SELECT xchange, symbol, company FROM symbol_lists
