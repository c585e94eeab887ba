-- Each program's core followed transitively; a cycle resolves to its smallest program id.
WITH RECURSIVE p AS (SELECT DISTINCT ie_programid AS id, ie_coreid AS core FROM programs),
e AS (SELECT id, core AS nxt FROM p WHERE core IS NOT NULL AND core <> id AND core IN (SELECT id FROM p)),
walk(start, cur, path, done) AS (
  SELECT id, id, [id], false FROM p
  UNION ALL
  SELECT w.start, e.nxt, list_append(w.path, e.nxt), list_contains(w.path, e.nxt)
  FROM walk w JOIN e ON w.cur = e.id WHERE NOT w.done
), last AS (
  SELECT * FROM walk WHERE done OR cur NOT IN (SELECT id FROM e)
), resolved AS (
  SELECT start,
         CASE WHEN done THEN list_min(path[list_position(path, cur):len(path) - 1]) ELSE cur END AS root_id,
         path
  FROM last
)
SELECT start AS ie_programid, root_id, CAST(list_position(path, root_id) - 1 AS INTEGER) AS hops FROM resolved
