-- The census of finished scans, zero counts where no vendor device was heard.
WITH discovered AS (
  SELECT scan_id, address, name,
         row_number() OVER (PARTITION BY scan_id, address
                            ORDER BY epoch DESC, (name IS NULL), name DESC) AS rk
  FROM detections
  WHERE starts_with(address, 'A4:C1:38')
), per_name AS (
  SELECT scan_id, name, count(*) AS devices FROM discovered WHERE rk = 1 GROUP BY scan_id, name
), totals AS (
  SELECT scan_id, count(*) AS device_count, sum(devices) AS record_count FROM per_name GROUP BY scan_id
)
SELECT r.scan_id, r.scanner, r.started_at,
       CAST(coalesce(t.device_count, 0) AS BIGINT) AS device_count,
       CAST(coalesce(t.record_count, 0) AS BIGINT) AS record_count
FROM scan_runs r LEFT JOIN totals t ON r.scan_id = t.scan_id
WHERE r.stopped_at IS NOT NULL
