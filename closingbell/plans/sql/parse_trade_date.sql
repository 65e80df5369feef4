-- Each distinct raw date field of the spool with the date it reads as.
WITH tdates AS (
    SELECT DISTINCT string_split(line, ',')[2] AS tdate
    FROM spool_lines WHERE len(string_split(line, ',')) >= 2
)
SELECT tdate,
       CASE WHEN regexp_full_match(rtrim(left(tdate, 11)), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(rtrim(left(tdate, 11)), '%d-%b-%Y') AS DATE) END AS trade_date
FROM tdates
