-- The latest submission per R1 path, defaults filled in.
SELECT r1_path,
       arg_max(request_id, (submitted_at, request_id)) AS request_id,
       arg_max(dest_dir, (submitted_at, request_id)) AS dest_dir,
       arg_max(sample_sheet_path, (submitted_at, request_id)) AS sample_sheet_path,
       arg_max(coalesce(has_index, true), (submitted_at, request_id)) AS has_index,
       arg_max(coalesce(min_file_size, 500000000), (submitted_at, request_id)) AS min_file_size,
       arg_max(coalesce(allow_check_failures, false), (submitted_at, request_id)) AS allow_check_failures,
       max(submitted_at) AS submitted_at,
       count(*) AS submissions
FROM archive_requests
GROUP BY r1_path
