-- Discovered devices (one per scan and address, named by the latest detection;
-- ties prefer a non-null name, then the greatest) counted per scan and name.
WITH discovered AS (
  SELECT scan_id, address, name,
         row_number() OVER (PARTITION BY scan_id, address
                            ORDER BY epoch DESC, (name IS NULL), name DESC) AS rk
  FROM detections
  WHERE starts_with(address, 'A4:C1:38')
)
SELECT scan_id, name, count(*) AS devices
FROM discovered
WHERE rk = 1
GROUP BY scan_id, name
