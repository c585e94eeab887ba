-- Normalised e-mails held by several active current contacts.
WITH c AS (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), m AS (
  SELECT DISTINCT nullif(lower(regexp_replace(emailaddress1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS email, contactid FROM c WHERE statecode = 0
)
SELECT email, count(*) AS n_contacts, list_sort(list(contactid)) AS contact_ids
FROM m WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
