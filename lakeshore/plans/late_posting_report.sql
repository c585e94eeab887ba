-- Postings recorded more than 30 days after their transaction date, per company and month.
WITH p AS (SELECT DISTINCT RECID, DATAAREAID, TRANSDATE, CREATEDDATETIME, AMOUNTMST FROM ledger_trans),
l AS (SELECT *, CAST(CAST(CREATEDDATETIME AS DATE) - TRANSDATE AS INTEGER) AS lag FROM p)
SELECT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS company,
       CAST(date_trunc('month', TRANSDATE) AS DATE) AS month,
       count(*) AS late_postings, CAST(sum(AMOUNTMST) AS DECIMAL(28,2)) AS late_amount, CAST(max(lag) AS INTEGER) AS max_lag
FROM l WHERE lag > 30 GROUP BY ALL
