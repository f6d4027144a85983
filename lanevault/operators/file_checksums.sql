-- MD5 of every captured body, as stored.
SELECT path, md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS size_bytes FROM small_files
