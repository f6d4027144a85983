-- Each distinct listing row once.
SELECT DISTINCT path, size_bytes, is_dir, modified_at, listed_at, crawler FROM fs_entries
