-- Attempts, failures and publication per archive folder.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM copy_events)
SELECT archive_path,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       count(*) FILTER (WHERE status = 'failed') AS failed_events,
       bool_or(status = 'published') AS published,
       min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       CAST(sum(bytes_copied) FILTER (WHERE status = 'copied') AS BIGINT) AS copied_bytes
FROM e GROUP BY archive_path
