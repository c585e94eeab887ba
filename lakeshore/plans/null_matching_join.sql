-- E-mail changes between consecutive versions of a contact; two nulls are equal.
WITH v AS (SELECT DISTINCT contactid, modifiedon, emailaddress1 FROM contacts),
l AS (
  SELECT *, lag(emailaddress1) OVER w AS prev, row_number() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY contactid ORDER BY modifiedon)
)
SELECT contactid, modifiedon, emailaddress1 IS DISTINCT FROM prev AS email_changed FROM l WHERE n > 1
