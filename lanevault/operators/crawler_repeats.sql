-- Rows, distinct rows and re-emissions per crawler.
WITH d AS (
    SELECT crawler, path, count(*) AS n
    FROM fs_entries GROUP BY path, size_bytes, is_dir, modified_at, listed_at, crawler
)
SELECT crawler, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows, count(DISTINCT path) AS paths
FROM d GROUP BY crawler
