-- Opportunity versions with validity intervals and status transitions.
WITH v AS (SELECT DISTINCT opportunityid, modifiedon, statuscode, statecode FROM opportunities),
w AS (
  SELECT *, row_number() OVER o AS version, lead(modifiedon) OVER o AS valid_to, lag(statuscode) OVER o AS previous_status
  FROM v WINDOW o AS (PARTITION BY opportunityid ORDER BY modifiedon)
)
SELECT opportunityid, CAST(version AS INTEGER) AS version, modifiedon AS valid_from, valid_to, statuscode, statecode, previous_status,
       CASE WHEN version > 1 THEN statuscode IS DISTINCT FROM previous_status ELSE false END AS status_changed
FROM w
