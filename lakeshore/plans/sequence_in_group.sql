-- Postings numbered from 1 within each voucher in record-id order.
WITH p AS (SELECT DISTINCT DATAAREAID, VOUCHER, RECID FROM ledger_trans)
SELECT DATAAREAID, VOUCHER, RECID,
       CAST(row_number() OVER (PARTITION BY DATAAREAID, VOUCHER ORDER BY RECID) AS INTEGER) AS line_no
FROM p
