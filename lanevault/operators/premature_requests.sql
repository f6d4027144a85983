-- Requests submitted before their R1 file settled at its final size.
WITH f AS (SELECT * FROM fs_entries WHERE NOT is_dir),
fin AS (
    SELECT path, first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS final_size
    FROM f GROUP BY path
), settled AS (
    SELECT fin.path, fin.final_size, min(f.listed_at) AS settled_at
    FROM fin JOIN f ON f.path = fin.path AND f.size_bytes = fin.final_size
    GROUP BY fin.path, fin.final_size
)
SELECT r.request_id, r.r1_path, r.submitted_at, s.settled_at, s.final_size
FROM archive_requests r JOIN settled s ON s.path = r.r1_path
WHERE r.submitted_at < s.settled_at
