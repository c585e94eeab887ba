-- Contacts with opportunities, with fellowships, or both; null is a member.
SELECT contactid, bool_or(a_in) AS in_a, bool_or(b_in) AS in_b
FROM (SELECT DISTINCT contactid, true AS a_in, false AS b_in FROM opportunities
      UNION ALL SELECT DISTINCT contactid, false, true FROM fellowships)
GROUP BY contactid
