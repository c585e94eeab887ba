-- Chart-of-accounts entries with their distinct postings and first and last posting dates.
WITH p AS (SELECT DISTINCT RECID, DATAAREAID, ACCOUNTNUM, TRANSDATE FROM ledger_trans),
u AS (
  SELECT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS co, ACCOUNTNUM AS acc, count(*) AS n, min(TRANSDATE) AS first_posting, max(TRANSDATE) AS last_posting
  FROM p GROUP BY ALL
)
SELECT a.DATAAREAID, a.ACCOUNTNUM, a.ACCOUNTNAME, coalesce(u.n, 0) AS postings, u.first_posting, u.last_posting
FROM (SELECT DISTINCT * FROM ledger_accounts) a
LEFT JOIN u ON upper(regexp_replace(a.DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = u.co AND a.ACCOUNTNUM = u.acc
