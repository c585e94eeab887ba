-- Ledger amounts per department, cost centre and year.
WITH p AS (SELECT DISTINCT RECID, DIMENSION, TRANSDATE, AMOUNTMST FROM ledger_trans)
SELECT nullif(DIMENSION[1], '') AS department, nullif(DIMENSION[2], '') AS cost_centre,
       CAST(year(TRANSDATE) AS INTEGER) AS year,
       CAST(sum(AMOUNTMST) AS DECIMAL(28,2)) AS amount, count(*) AS postings
FROM p GROUP BY ALL
