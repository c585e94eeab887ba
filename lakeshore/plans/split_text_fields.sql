-- Words of each distinct posting's text with their 0-based position.
WITH p AS (SELECT DISTINCT RECID, TXT FROM ledger_trans),
s AS (SELECT RECID, regexp_replace(TXT, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') AS t FROM p),
w AS (SELECT RECID, regexp_split_to_array(t, '[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+') AS words FROM s WHERE t <> '')
SELECT RECID, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM w, range(1, len(words) + 1) r(i)
