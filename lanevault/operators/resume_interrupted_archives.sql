-- Folders never published, with where their last attempt stopped.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM copy_events),
f AS (
    SELECT archive_path, max(attempt) AS last_attempt, max(event_time) AS last_event_time,
           bool_or(status = 'published') AS published
    FROM e GROUP BY archive_path
), last AS (
    SELECT f.archive_path,
           count(DISTINCT e.dest_name) FILTER (WHERE e.status = 'copied') AS copied_files,
           count(DISTINCT e.dest_name) FILTER (WHERE e.status = 'started') AS started_files
    FROM f JOIN e ON e.archive_path = f.archive_path AND e.attempt = f.last_attempt
    GROUP BY f.archive_path
), failed AS (
    SELECT f.archive_path,
           first(e.dest_name ORDER BY e.event_time DESC, e.dest_name ASC) AS failed_file
    FROM f JOIN e ON e.archive_path = f.archive_path AND e.attempt = f.last_attempt AND e.status = 'failed'
    GROUP BY f.archive_path
)
SELECT f.archive_path, f.last_attempt, last.copied_files, last.started_files, failed.failed_file,
       f.last_event_time, f.last_attempt + 1 AS next_attempt
FROM f JOIN last USING (archive_path) LEFT JOIN failed USING (archive_path)
WHERE NOT f.published
