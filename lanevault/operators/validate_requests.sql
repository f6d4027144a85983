-- Requests with their first problem.
WITH c AS (
    SELECT r.*, count(*) OVER (PARTITION BY request_id) AS copies FROM archive_requests r
), p AS (
    SELECT request_id,
           CASE WHEN NOT starts_with(r1_path, '/') THEN 'relative_r1_path'
                WHEN NOT starts_with(dest_dir, '/') THEN 'relative_dest_dir'
                WHEN NOT starts_with(sample_sheet_path, '/') THEN 'relative_sheet'
                WHEN min_file_size < 0 THEN 'negative_min_file_size'
                WHEN copies > 1 THEN 'duplicate_id'
           END AS problem
    FROM c
)
SELECT request_id, problem FROM p WHERE problem IS NOT NULL
