-- Per link between landed tables: rows, empty references and references to records that were never landed.
SELECT 'programs' AS child_table, 'ie_programtypeid' AS child_column, 'program_types' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_programtypeid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_programtypeid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_programtypeid, ie_programtypeid IS NOT NULL AND NOT EXISTS (FROM program_types p WHERE p.ie_programtypeid = c.ie_programtypeid) AS missing FROM programs c)
UNION ALL SELECT 'programs' AS child_table, 'ie_agrupationid' AS child_column, 'program_groups' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_agrupationid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_agrupationid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_agrupationid, ie_agrupationid IS NOT NULL AND NOT EXISTS (FROM program_groups p WHERE p.ie_agrupationid = c.ie_agrupationid) AS missing FROM programs c)
UNION ALL SELECT 'programs' AS child_table, 'ie_coreid' AS child_column, 'programs' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_coreid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_coreid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_coreid, ie_coreid IS NOT NULL AND NOT EXISTS (FROM programs p WHERE p.ie_programid = c.ie_coreid) AS missing FROM programs c)
UNION ALL SELECT 'program_schools' AS child_table, 'ie_programid' AS child_column, 'programs' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_programid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_programid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_programid, ie_programid IS NOT NULL AND NOT EXISTS (FROM programs p WHERE p.ie_programid = c.ie_programid) AS missing FROM program_schools c)
UNION ALL SELECT 'program_schools' AS child_table, 'ie_ieschoolid' AS child_column, 'schools' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_ieschoolid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_ieschoolid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_ieschoolid, ie_ieschoolid IS NOT NULL AND NOT EXISTS (FROM schools p WHERE p.ie_ieschoolid = c.ie_ieschoolid) AS missing FROM program_schools c)
UNION ALL SELECT 'opportunities' AS child_table, 'ie_programid' AS child_column, 'programs' AS parent_table, count(*) AS child_rows, count(*) FILTER (ie_programid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT ie_programid) FILTER (missing) AS orphan_keys
FROM (SELECT ie_programid, ie_programid IS NOT NULL AND NOT EXISTS (FROM programs p WHERE p.ie_programid = c.ie_programid) AS missing FROM opportunities c)
UNION ALL SELECT 'experiences' AS child_table, 'contactid' AS child_column, 'contacts' AS parent_table, count(*) AS child_rows, count(*) FILTER (contactid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT contactid) FILTER (missing) AS orphan_keys
FROM (SELECT contactid, contactid IS NOT NULL AND NOT EXISTS (FROM contacts p WHERE p.contactid = c.contactid) AS missing FROM experiences c)
UNION ALL SELECT 'opportunities' AS child_table, 'contactid' AS child_column, 'contacts' AS parent_table, count(*) AS child_rows, count(*) FILTER (contactid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT contactid) FILTER (missing) AS orphan_keys
FROM (SELECT contactid, contactid IS NOT NULL AND NOT EXISTS (FROM contacts p WHERE p.contactid = c.contactid) AS missing FROM opportunities c)
UNION ALL SELECT 'fellowships' AS child_table, 'contactid' AS child_column, 'contacts' AS parent_table, count(*) AS child_rows, count(*) FILTER (contactid IS NULL) AS null_rows,
       count(*) FILTER (missing) AS orphan_rows, count(DISTINCT contactid) FILTER (missing) AS orphan_keys
FROM (SELECT contactid, contactid IS NOT NULL AND NOT EXISTS (FROM contacts p WHERE p.contactid = c.contactid) AS missing FROM fellowships c)
UNION ALL SELECT 'ledger_trans', 'ACCOUNTNUM', 'ledger_accounts', count(*), count(*) FILTER (ACCOUNTNUM IS NULL),
       count(*) FILTER (missing), count(DISTINCT (DATAAREAID, ACCOUNTNUM)) FILTER (missing)
FROM (SELECT DATAAREAID, ACCOUNTNUM, ACCOUNTNUM IS NOT NULL
             AND NOT EXISTS (FROM ledger_accounts p WHERE p.ACCOUNTNUM = c.ACCOUNTNUM AND p.DATAAREAID = c.DATAAREAID) AS missing FROM ledger_trans c)
