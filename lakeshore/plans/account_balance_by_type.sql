-- Monthly net movement and running closing balance per company and ledger account type.
WITH p AS (SELECT DISTINCT RECID, DATAAREAID, ACCOUNTNUM, TRANSDATE, AMOUNTMST FROM ledger_trans),
tb AS (
  SELECT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS company, ACCOUNTNUM, CAST(date_trunc('month', TRANSDATE) AS DATE) AS month,
         sum(AMOUNTMST) AS net
  FROM p GROUP BY ALL
), e(v, d) AS (VALUES (0, 'Profit and loss'), (1, 'Revenue'), (2, 'Cost'), (3, 'Balance'), (4, 'Asset'), (5, 'Liability'),
                      (6, 'Header'), (7, 'Empty header'), (8, 'Page header'), (9, 'Total'), (10, 'Group total')),
t AS (
  SELECT upper(regexp_replace(a.DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS co, a.ACCOUNTNUM AS acc, min(e.d) AS account_type
  FROM ledger_accounts a LEFT JOIN e ON a.ACCOUNTPLTYPE = e.v GROUP BY ALL
), m AS (
  SELECT tb.company, t.account_type, tb.month, count(*) AS accounts, CAST(sum(tb.net) AS DECIMAL(28,2)) AS net
  FROM tb LEFT JOIN t ON tb.company = t.co AND tb.ACCOUNTNUM = t.acc GROUP BY ALL
)
SELECT *, CAST(sum(net) OVER (PARTITION BY company, account_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS closing
FROM m
