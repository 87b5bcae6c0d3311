-- Files, zero-byte files and bytes under the raw folder.
SELECT count(*) AS files, count(*) FILTER (WHERE bytes = 0) AS empty_files,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM raw_files WHERE starts_with(path, '/data/raw/sensor-archive/')
