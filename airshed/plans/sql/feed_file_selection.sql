-- Feed files: directly in the raw folder, token in the name (case-sensitive).
SELECT 'pollution' AS feed, path, bytes FROM raw_files
WHERE path = '/data/raw/sensor-archive/' || file_name AND strpos(file_name, 'sds011sof') > 0
UNION ALL
SELECT 'weather' AS feed, path, bytes FROM raw_files
WHERE path = '/data/raw/sensor-archive/' || file_name AND strpos(file_name, 'bme280sof') > 0
