-- Files listed with more than one distinct size.
WITH f AS (SELECT * FROM fs_entries WHERE NOT is_dir)
SELECT path,
       first(size_bytes ORDER BY listed_at ASC, size_bytes DESC NULLS LAST) AS first_size,
       first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS last_size,
       count(DISTINCT size_bytes) AS sizes,
       min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at
FROM f GROUP BY path
HAVING count(DISTINCT size_bytes) > 1
