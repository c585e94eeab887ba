-- Each program's group with the unknown-member defaults.
SELECT p.ie_programid, coalesce(p.ie_agrupationid, '4F4C54C3-4A70-4588-8F11-C5E919A9CE75') AS group_id, coalesce(g.ie_name, 'N/A') AS group_name
FROM programs p LEFT JOIN program_groups g ON p.ie_agrupationid = g.ie_agrupationid
