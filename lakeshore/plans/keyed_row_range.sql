-- First page of 300000 rows of company 'bsc' in (company, record id) order.
SELECT RECID, row_num FROM (
  SELECT RECID, row_number() OVER (ORDER BY DATAAREAID, RECID) AS row_num FROM ledger_trans WHERE DATAAREAID = 'bsc'
) WHERE row_num > 0 AND row_num <= 300000
