-- Journal vouchers whose distinct postings do not net to zero.
WITH p AS (SELECT DISTINCT RECID, DATAAREAID, VOUCHER, TRANSDATE, AMOUNTMST FROM ledger_trans)
SELECT DATAAREAID, VOUCHER, count(*) AS postings, CAST(sum(AMOUNTMST) AS DECIMAL(28,2)) AS imbalance,
       min(TRANSDATE) AS first_date, max(TRANSDATE) AS last_date
FROM p GROUP BY ALL HAVING sum(AMOUNTMST) <> 0
