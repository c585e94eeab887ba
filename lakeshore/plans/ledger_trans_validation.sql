-- First failing landing rule of each posting, or null when valid.
WITH acc AS (
  SELECT DISTINCT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS co, ACCOUNTNUM FROM ledger_accounts
), t AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.RECID) AS copy_no,
         EXISTS (SELECT 1 FROM acc WHERE acc.ACCOUNTNUM = l.ACCOUNTNUM
                 AND acc.co = upper(regexp_replace(l.DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g'))) AS known
  FROM ledger_trans l
)
SELECT RECID, DATAAREAID, ACCOUNTNUM,
       CASE WHEN NOT known THEN 'unknown_account' WHEN CURRENCYCODE IS NULL THEN 'missing_currency'
            WHEN copy_no > 1 THEN 'repeated_row' END AS reason
FROM t
