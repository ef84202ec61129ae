-- Publishable vendor detections whose service data holds no frame.
SELECT scan_id, epoch, address, name, rssi, service_data, 'missing_service_data' AS reason
FROM detections
WHERE starts_with(address, 'A4:C1:38')
  AND name IS NOT NULL AND name <> ''
  AND service_data IS NOT NULL
  AND service_data['0000181a-0000-1000-8000-00805f9b34fb'] IS NULL
