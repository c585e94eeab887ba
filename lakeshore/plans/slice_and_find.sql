-- Slices and searches of each distinct voucher code.
WITH v AS (SELECT DISTINCT VOUCHER FROM ledger_trans)
SELECT VOUCHER,
       substr(VOUCHER, 1, 2) AS head,
       CASE WHEN length(VOUCHER) >= 7 THEN substr(VOUCHER, length(VOUCHER) - 6, 7) ELSE VOUCHER END AS tail,
       substr(VOUCHER, 4, greatest(length(VOUCHER) - 11, 0)) AS middle,
       contains(VOUCHER, 'BSC') AS has_bsc,
       CAST(instr(VOUCHER, '-') - 1 AS INTEGER) AS first_dash
FROM v
