-- Raw beacons surviving the three-day purge; rows from a source bucket are spared.
SELECT * FROM beacon_ingest
WHERE NOT coalesce($active AND event_timestamp < TIMESTAMP '$cutoff' AND source_bucket IS NULL, FALSE)
