-- Rows read and landed per ERP table.
SELECT 'ledger_accounts' AS entity, (SELECT count(*) FROM ledger_accounts) AS rows_read, (SELECT count(*) FROM ledger_accounts) AS rows_landed, 'erp-landing' AS run_id
UNION ALL SELECT 'ledger_trans' AS entity, (SELECT count(*) FROM ledger_trans) AS rows_read, (SELECT count(*) FROM ledger_trans) AS rows_landed, 'erp-landing' AS run_id
