-- Contact versions with their validity intervals.
WITH v AS (SELECT DISTINCT * FROM contacts)
SELECT *, modifiedon AS valid_from, lead(modifiedon) OVER (PARTITION BY contactid ORDER BY modifiedon) AS valid_to,
       lead(modifiedon) OVER (PARTITION BY contactid ORDER BY modifiedon) IS NULL AS is_current
FROM v
