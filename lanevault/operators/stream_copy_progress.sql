-- Live copy state per archive folder.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM copy_events),
f AS (
    SELECT archive_path, max(attempt) AS last_attempt, max(event_time) AS last_event_time,
           bool_or(status = 'published') AS published
    FROM e GROUP BY archive_path
), last AS (
    SELECT f.archive_path,
           count(DISTINCT e.dest_name) FILTER (WHERE e.status = 'copied') AS copied_files,
           bool_or(e.status = 'failed') AS failed
    FROM f JOIN e ON e.archive_path = f.archive_path AND e.attempt = f.last_attempt
    GROUP BY f.archive_path
)
SELECT f.archive_path, f.last_attempt,
       CASE WHEN f.published THEN 'published' WHEN last.failed THEN 'failed' ELSE 'in_progress' END AS state,
       last.copied_files, f.last_event_time
FROM f JOIN last USING (archive_path)
