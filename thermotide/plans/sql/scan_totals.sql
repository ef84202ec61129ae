-- Per scan: distinct names (null and empty each once) and discovered devices.
WITH discovered AS (
  SELECT scan_id, address, name,
         row_number() OVER (PARTITION BY scan_id, address
                            ORDER BY epoch DESC, (name IS NULL), name DESC) AS rk
  FROM detections
  WHERE starts_with(address, 'A4:C1:38')
), per_name AS (
  SELECT scan_id, name, count(*) AS devices FROM discovered WHERE rk = 1 GROUP BY scan_id, name
)
SELECT scan_id, count(*) AS device_count, CAST(sum(devices) AS BIGINT) AS record_count
FROM per_name
GROUP BY scan_id
