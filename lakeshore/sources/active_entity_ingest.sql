-- Active contacts, key first.
SELECT * FROM contacts WHERE statecode = 0
