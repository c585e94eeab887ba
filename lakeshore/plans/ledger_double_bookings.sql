WITH p AS (
  SELECT DISTINCT RECID, upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS company,
    ACCOUNTNUM, TRANSDATE, VOUCHER, AMOUNTMST
  FROM ledger_trans WHERE AMOUNTMST <> 0)
SELECT b.*, a.RECID AS earlier_recid, a.VOUCHER AS earlier_voucher
FROM p b JOIN p a ON a.company = b.company AND a.ACCOUNTNUM = b.ACCOUNTNUM AND a.AMOUNTMST = b.AMOUNTMST
  AND a.VOUCHER <> b.VOUCHER AND (a.TRANSDATE, a.RECID) < (b.TRANSDATE, b.RECID) AND b.TRANSDATE - a.TRANSDATE <= 30
QUALIFY row_number() OVER (PARTITION BY b.RECID ORDER BY a.TRANSDATE DESC, a.RECID DESC) = 1
