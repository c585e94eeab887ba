-- Chart of accounts: distinct upper-cased company, account, name and type description.
SELECT DISTINCT upper(a.DATAAREAID) AS DATAAREAID, a.ACCOUNTNUM, a.ACCOUNTNAME, t.d AS LedgerAccountType
FROM ledger_accounts a
LEFT JOIN (VALUES (0, 'Profit and loss'), (1, 'Revenue'), (2, 'Cost'), (3, 'Balance'), (4, 'Asset'),
                  (5, 'Liability'), (6, 'Header'), (7, 'Empty header'), (8, 'Page header'), (9, 'Total'),
                  (10, 'Group total')) t(v, d)
  ON a.ACCOUNTPLTYPE = t.v
