"""Declared schemas of the input tables; nothing is inferred."""

DETECTIONS = (
    "scan_id bigint, epoch double, address string, name string, rssi int, "
    "service_data map<string,binary>"
)
MESSAGES = "message_id string, value binary, attributes map<string,string>, publish_time timestamp"
LOCATIONS = "devicename string, location string"
DEVICE_DOCS = "devicename string, trailing_15_min_temperature double, window_end timestamp"
SCAN_RUNS = "scan_id bigint, scanner string, started_at timestamp, stopped_at timestamp"

TABLES = {
    "detections": DETECTIONS,
    "messages": MESSAGES,
    "locations": LOCATIONS,
    "device_docs": DEVICE_DOCS,
    "scan_runs": SCAN_RUNS,
}

# Columns of the produced tables.
READING_COLUMNS = ["epoch", "device", "devicename", "rssi", "advertisement"]
DECODED_COLUMNS = [
    "message_id", "epoch", "device", "devicename", "rssi", "advertisement", "utc",
    "temperature", "humidity", "battery", "packet_counter", "event_time",
]
LOCATED_COLUMNS = DECODED_COLUMNS[:-1] + ["location", "event_time"]
LOCATED = (
    "message_id string, epoch double, device string, devicename string, rssi int, advertisement binary, utc string, "
    "temperature double, humidity int, battery int, packet_counter int, location string, event_time timestamp"
)
# Every message after parsing and decoding, and then with its room or the reason to reject it.
# Jobs stage this once and derive all their outputs from it.
PARSED_COLUMNS = [
    "message_id", "value", "publish_time", "valid", "ok", "epoch", "device", "devicename", "rssi", "advertisement",
    "has_device", "has_rssi", "event_time", "frame_ok", "utc", "temperature", "temperature_tenths", "humidity",
    "battery", "packet_counter",
]
STAGED_COLUMNS = [*PARSED_COLUMNS, "location", "reason"]
PARSED = (
    "message_id string, value binary, publish_time timestamp, valid boolean, ok boolean, epoch double, device string, "
    "devicename string, rssi int, advertisement binary, has_device boolean, has_rssi boolean, event_time timestamp, "
    "frame_ok boolean, utc string, temperature double, temperature_tenths int, humidity int, battery int, packet_counter int"
)
STAGED = f"{PARSED}, location string, reason string"
RECONCILED = (
    "window_start string, latest timestamp, bucket_end timestamp, raw_records bigint, processed_records bigint, "
    "invalid_utf8 bigint, malformed_record bigint, short_frame bigint, unknown_device bigint"
)
SCAN_DEVICES = "scan_id bigint, address string, latest struct<epoch: double, name: string>"
# Partition column last, where a file source places it.
MEANS = (
    "devicename string, window_start timestamp, window_end timestamp, n bigint, mean double, "
    "minutes int, measure string"
)
CLIMATE = (
    "minutes int, devicename string, location string, window_start timestamp, window_end timestamp, n bigint, "
    "temperature double, temperature_min double, temperature_max double, humidity double"
)
DELIVERED_IDS = "window_start string, message_id string, copies bigint, publish_time timestamp, digest string"
CURRENT_CLIMATE = (
    "devicename string, location string, last_seen timestamp, trailing_15_min_temperature double, "
    "trailing_30_min_temperature double, trailing_60_min_temperature double, trailing_15_min_humidity double, "
    "trailing_30_min_humidity double, trailing_60_min_humidity double"
)
MINUTE_SUMS = "devicename string, _minute bigint, n bigint, _s_temperature bigint, _s_humidity bigint"
QUARANTINE_COLUMNS = ["message_id", "value", "publish_time", "reason"]
MEAN_LONG_COLUMNS = ["measure", "minutes", "devicename", "window_start", "window_end", "n", "mean"]
MEAN_COLUMNS = ["devicename", "window_start", "window_end", "n", "mean"]
STATE_COLUMNS = ["devicename", "trailing_15_min_temperature", "window_end"]
