-- Current state per path from the valid listing rows.
WITH valid AS (
    SELECT DISTINCT * FROM fs_entries
    WHERE starts_with(path, '/') AND NOT coalesce(size_bytes < 0, false) AND NOT (NOT is_dir AND size_bytes IS NULL)
)
SELECT path,
       first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST, modified_at DESC NULLS LAST, is_dir DESC NULLS LAST, crawler DESC NULLS LAST) AS size_bytes,
       first(is_dir ORDER BY listed_at DESC, size_bytes DESC NULLS LAST, modified_at DESC NULLS LAST, is_dir DESC NULLS LAST, crawler DESC NULLS LAST) AS is_dir,
       first(modified_at ORDER BY listed_at DESC, size_bytes DESC NULLS LAST, modified_at DESC NULLS LAST, is_dir DESC NULLS LAST, crawler DESC NULLS LAST) AS modified_at,
       max(listed_at) AS listed_at,
       first(crawler ORDER BY listed_at DESC, size_bytes DESC NULLS LAST, modified_at DESC NULLS LAST, is_dir DESC NULLS LAST, crawler DESC NULLS LAST) AS crawler,
       count(*) AS listings,
       count(DISTINCT size_bytes) > 1 AS size_changed
FROM valid GROUP BY path
