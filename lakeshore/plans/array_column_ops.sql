-- Dimension list operations per distinct posting.
WITH p AS (SELECT DISTINCT RECID, DIMENSION, DATAAREAID FROM ledger_trans),
q AS (SELECT *, coalesce(list_position(DIMENSION, ''), 0) AS fe FROM p)
SELECT RECID, CAST(len(DIMENSION) AS INTEGER) AS n, DIMENSION[1] AS department, DIMENSION[2] AS cost_centre,
       CASE WHEN fe = 0 THEN DIMENSION ELSE list_concat(DIMENSION[1:fe - 1], DIMENSION[fe + 1:]) END AS without_first_empty,
       list_append(DIMENSION, DATAAREAID) AS with_company
FROM q
