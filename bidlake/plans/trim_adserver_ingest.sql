-- Landing rows surviving the three-day purge.
SELECT * FROM adserver_ingest
WHERE NOT coalesce($active AND event_timestamp < TIMESTAMP '$cutoff', FALSE)
