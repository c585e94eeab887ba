-- Rows read and landed per CRM table.
SELECT 'programs' AS entity, (SELECT count(*) FROM programs) AS rows_read, (SELECT count(*) FROM programs) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'program_types' AS entity, (SELECT count(*) FROM program_types) AS rows_read, (SELECT count(*) FROM program_types) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'schools' AS entity, (SELECT count(*) FROM schools) AS rows_read, (SELECT count(*) FROM schools WHERE statecode = 0) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'program_schools' AS entity, (SELECT count(*) FROM program_schools) AS rows_read, (SELECT count(*) FROM program_schools) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'program_groups' AS entity, (SELECT count(*) FROM program_groups) AS rows_read, (SELECT count(*) FROM program_groups WHERE statecode = 0) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'option_labels' AS entity, (SELECT count(*) FROM option_labels) AS rows_read, (SELECT count(*) FROM option_labels) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'contacts' AS entity, (SELECT count(*) FROM contacts) AS rows_read, (SELECT count(*) FROM contacts WHERE statecode = 0) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'experiences' AS entity, (SELECT count(*) FROM experiences) AS rows_read, (SELECT count(*) FROM experiences WHERE statecode = 0) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'opportunities' AS entity, (SELECT count(*) FROM opportunities) AS rows_read, (SELECT count(*) FROM opportunities) AS rows_landed, 'crm-landing' AS run_id
UNION ALL SELECT 'fellowships' AS entity, (SELECT count(*) FROM fellowships) AS rows_read, (SELECT count(*) FROM fellowships WHERE statecode = 0) AS rows_landed, 'crm-landing' AS run_id
