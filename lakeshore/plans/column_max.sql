-- Largest amount, latest transaction date and largest record id of the ledger.
SELECT max(AMOUNTMST) AS max_amount, max(TRANSDATE) AS max_transdate, max(RECID) AS max_recid FROM ledger_trans
