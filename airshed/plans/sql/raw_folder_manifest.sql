-- Every file under the raw folder with its path relative to it.
SELECT substr(path, 26) AS relative_path, bytes FROM raw_files
WHERE starts_with(path, '/data/raw/sensor-archive/')
