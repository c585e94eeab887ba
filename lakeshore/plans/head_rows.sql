-- First five accounts in (company, account number) order.
SELECT CAST(row_number() OVER (ORDER BY DATAAREAID, ACCOUNTNUM) AS INTEGER) AS pos, DATAAREAID, ACCOUNTNUM, ACCOUNTNAME, ACCOUNTPLTYPE
FROM ledger_accounts ORDER BY DATAAREAID, ACCOUNTNUM LIMIT 5
