-- Requests whose sample sheet is not a listed file.
SELECT request_id, sample_sheet_path
FROM archive_requests r
WHERE NOT EXISTS (SELECT 1 FROM fs_entries f WHERE NOT f.is_dir AND f.path = r.sample_sheet_path)
