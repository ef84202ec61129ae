-- The name-to-room mapping exactly as stored.
SELECT devicename, location FROM locations
