-- Copy activity per UTC day, each event counted once.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM copy_events)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'copied') AS copied_files,
       CAST(coalesce(sum(coalesce(bytes_copied, 0)) FILTER (WHERE status = 'copied'), 0) AS BIGINT) AS copied_bytes,
       count(*) FILTER (WHERE status = 'failed') AS failed_files,
       count(*) FILTER (WHERE status = 'published') AS published_folders,
       count(*) AS events
FROM e GROUP BY 1
