-- Monthly trial balance per company and account with the running closing balance.
WITH p AS (
  SELECT DISTINCT RECID, DATAAREAID, ACCOUNTNUM, TRANSDATE, AMOUNTMST FROM ledger_trans
), m AS (
  SELECT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS company,
         ACCOUNTNUM, CAST(date_trunc('month', TRANSDATE) AS DATE) AS month,
         CAST(sum(CASE WHEN AMOUNTMST > 0 THEN AMOUNTMST ELSE 0 END) AS DECIMAL(28,2)) AS debit,
         CAST(sum(CASE WHEN AMOUNTMST < 0 THEN AMOUNTMST ELSE 0 END) AS DECIMAL(28,2)) AS credit,
         count(*) AS postings
  FROM p GROUP BY ALL
)
SELECT company, ACCOUNTNUM, month, debit, credit, CAST(debit + credit AS DECIMAL(28,2)) AS net, postings,
       CAST(sum(debit + credit) OVER (PARTITION BY company, ACCOUNTNUM ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS closing
FROM m
