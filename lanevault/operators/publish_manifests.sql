-- Manifests of folders whose last attempt copied every file it started.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM copy_events),
f AS (SELECT archive_path, max(attempt) AS last_attempt FROM e GROUP BY archive_path),
cur AS (SELECT e.* FROM e JOIN f ON e.archive_path = f.archive_path AND e.attempt = f.last_attempt),
ready AS (
    SELECT archive_path FROM cur GROUP BY archive_path
    HAVING count(*) FILTER (WHERE status = 'copied') > 0
       AND count(DISTINCT dest_name) FILTER (WHERE status = 'started' AND dest_name NOT IN (
           SELECT c2.dest_name FROM cur c2 WHERE c2.archive_path = cur.archive_path AND c2.status = 'copied')) = 0
), latest AS (
    SELECT archive_path, dest_name, first(md5 ORDER BY event_time DESC, event_id DESC) AS md5
    FROM cur WHERE status = 'copied' AND archive_path IN (SELECT archive_path FROM ready)
    GROUP BY archive_path, dest_name
), ranked AS (
    SELECT *, CASE regexp_extract(dest_name, '_(R1|R2|I1|I2)_', 1)
                  WHEN 'R1' THEN 0 WHEN 'R2' THEN 1 WHEN 'I1' THEN 2 WHEN 'I2' THEN 3 ELSE 4 END AS r
    FROM latest
)
SELECT archive_path, regexp_extract(archive_path, '[^/]*$') || '.md5' AS manifest_name,
       string_agg(dest_name || chr(9) || md5 || chr(10), '' ORDER BY r, dest_name) AS manifest_text,
       count(*) AS files
FROM ranked GROUP BY archive_path HAVING count(*) = count(md5)
