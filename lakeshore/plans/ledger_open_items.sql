WITH p AS (
  SELECT DISTINCT RECID, upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS company,
    ACCOUNTNUM, TRANSDATE, AMOUNTMST
  FROM ledger_trans WHERE TRANSDATE < DATE '2027-01-01'),
s AS (
  SELECT *, sign(sum(AMOUNTMST) OVER a) AS side, sum(AMOUNTMST) OVER a AS balance,
    sum(AMOUNTMST) OVER (PARTITION BY company, ACCOUNTNUM, sign(AMOUNTMST) ORDER BY TRANSDATE DESC, RECID DESC) AS newest
  FROM p WINDOW a AS (PARTITION BY company, ACCOUNTNUM))
-- What stays open is the newest part of the items, as large as the balance.
SELECT RECID, company, ACCOUNTNUM, TRANSDATE, AMOUNTMST,
  (side * least(abs(AMOUNTMST), abs(balance) - abs(newest - AMOUNTMST)))::DECIMAL(18,2) AS open_amount,
  DATE '2027-01-01' - TRANSDATE::DATE AS age_days
FROM s WHERE side <> 0 AND sign(AMOUNTMST) = side AND abs(newest - AMOUNTMST) < abs(balance)
