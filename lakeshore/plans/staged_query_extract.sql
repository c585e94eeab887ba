-- Current version of every opportunity.
SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1
