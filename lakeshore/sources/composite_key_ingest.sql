-- Every posting, composite key first.
SELECT DATAAREAID, RECID, * EXCLUDE (DATAAREAID, RECID) FROM ledger_trans
