-- Up to three active fellowships per aid: approved first, then most recent, then lowest id.
SELECT ie_financialaidid, CAST(k AS INTEGER) AS rank, ie_applicationfafellowshipid FROM (
  SELECT *, row_number() OVER (PARTITION BY ie_financialaidid
      ORDER BY coalesce(lower(regexp_replace(ie_status, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'approved', false) DESC, modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) AS k
  FROM (SELECT DISTINCT * FROM fellowships WHERE statecode = 0)
) WHERE k <= 3
