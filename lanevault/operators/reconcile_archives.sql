-- Published archive folders against the current listing, and folders without a publication.
WITH pub AS (
    SELECT DISTINCT p.archive_path, p.event_time AS published_at, c.dest_name, c.bytes_copied
    FROM copy_events p JOIN copy_events c
      ON c.archive_path = p.archive_path AND c.attempt = p.attempt AND c.status = 'copied'
    WHERE p.status = 'published'
    UNION
    SELECT archive_path, published_at, dest_name, bytes_copied FROM job_copies WHERE published_at IS NOT NULL
), last AS (
    SELECT * FROM pub WHERE published_at = (SELECT max(published_at) FROM pub o WHERE o.archive_path = pub.archive_path)
), cur AS (
    SELECT path, first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS size_bytes,
           first(is_dir ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS is_dir
    FROM fs_entries GROUP BY path
), counted AS (
    SELECT archive_path, published_at, count(DISTINCT dest_name) AS recorded_files,
           count(DISTINCT dest_name) FILTER (WHERE size_bytes = bytes_copied) AS found_files,
           count(cur.path) AS listed_files
    FROM last LEFT JOIN cur ON cur.path = archive_path || '/' || dest_name AND NOT cur.is_dir
    GROUP BY archive_path, published_at
), dirs AS (
    SELECT path AS archive_path FROM cur WHERE is_dir AND regexp_full_match(path, '/archive/[^/]+')
)
SELECT archive_path, published_at, coalesce(recorded_files, 0) AS recorded_files, coalesce(found_files, 0) AS found_files,
       CASE WHEN published_at IS NULL THEN 'unrecorded'
            WHEN recorded_files = found_files THEN 'complete'
            WHEN published_at > (SELECT max(listed_at) FROM fs_entries) THEN 'not_crawled'
            WHEN listed_files = 0 THEN 'lost'
            ELSE 'damaged' END AS status
FROM counted FULL JOIN dirs USING (archive_path)
