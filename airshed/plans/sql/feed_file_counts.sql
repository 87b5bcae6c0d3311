-- Selected feed files holding data, per feed; both feeds always present.
WITH feeds(feed, token) AS (VALUES ('pollution', 'sds011sof'), ('weather', 'bme280sof'))
SELECT f.feed, count(r.path) AS files, CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS total_bytes
FROM feeds f LEFT JOIN raw_files r
  ON r.path = '/data/raw/sensor-archive/' || r.file_name AND strpos(r.file_name, f.token) > 0 AND r.bytes > 0
GROUP BY f.feed
