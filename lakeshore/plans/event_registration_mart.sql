-- Sign-ups to events with activity, without those followed by an error of the same user.
WITH a AS (
  SELECT DISTINCT *, json_extract_string(props, '$.k') AS event
  FROM events WHERE json_valid(props) AND json_extract_string(props, '$.k') IS NOT NULL AND user_id IS NOT NULL
), live AS (SELECT event, min(ts) AS first_ts FROM a WHERE event_type IN ('view', 'click') GROUP BY event)
SELECT event_id AS EventRegId, user_id AS PersonId, a.event AS EventName, first_ts AS EventDate, ts AS EventRegDate,
       CASE WHEN EXISTS (FROM a p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id AND p.event = a.event AND p.ts > a.ts)
            THEN 'Confirmed attendance' END AS Attendance
FROM a JOIN live ON live.event = a.event
WHERE event_type = 'signup'
  AND NOT EXISTS (FROM a e WHERE e.event_type = 'error' AND e.user_id = a.user_id AND e.event = a.event AND e.ts > a.ts)
