-- Manifest lines and unlisted files of every captured archive manifest.
WITH sums AS (
    SELECT path, md5(content) AS md5 FROM small_files
), manifests AS (
    SELECT path AS manifest_path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS archive_path,
           string_split(decode(content), chr(10)) AS lines
    FROM small_files
    WHERE regexp_full_match(path, '/archive/([^/]+)/[^/]+\.md5')
      AND regexp_extract(path, '^/archive/([^/]+)/', 1) || '.md5' = regexp_extract(path, '[^/]*$')
), kept AS (
    SELECT manifest_path, archive_path,
           CASE WHEN lines[len(lines)] = '' THEN lines[1:len(lines) - 1] ELSE lines END AS lines
    FROM manifests
), lines AS (
    SELECT manifest_path, archive_path, unnest(lines) AS line FROM kept
), parts AS (
    SELECT *, string_split(line, chr(9)) AS p FROM lines
), parsed AS (
    SELECT archive_path,
           len(p) = 2 AND p[1] <> '' AND p[2] <> '' AS good,
           CASE WHEN len(p) = 2 AND p[1] <> '' AND p[2] <> '' THEN p[1] END AS name,
           CASE WHEN len(p) = 2 AND p[1] <> '' AND p[2] <> '' THEN p[2] END AS listed_md5
    FROM parts
)
SELECT parsed.archive_path, name, listed_md5, s.md5 AS actual_md5,
       CASE WHEN NOT good THEN 'bad_line' WHEN s.md5 IS NULL THEN 'not_captured'
            WHEN s.md5 = listed_md5 THEN 'ok' ELSE 'mismatch' END AS status
FROM parsed LEFT JOIN sums s ON s.path = parsed.archive_path || '/' || parsed.name
UNION ALL
SELECT m.archive_path, regexp_extract(s.path, '[^/]*$') AS name, NULL AS listed_md5, s.md5 AS actual_md5, 'unlisted' AS status
FROM manifests m JOIN sums s ON regexp_extract(s.path, '^(.*)/[^/]*$', 1) = m.archive_path AND s.path <> m.manifest_path
WHERE regexp_extract(s.path, '[^/]*$') NOT IN (
    SELECT name FROM parsed WHERE parsed.archive_path = m.archive_path AND good
)
