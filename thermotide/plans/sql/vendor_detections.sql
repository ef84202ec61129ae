-- Detections whose address starts with the vendor prefix, case-sensitively.
SELECT scan_id, epoch, address, name, rssi, service_data
FROM detections
WHERE starts_with(address, 'A4:C1:38')
