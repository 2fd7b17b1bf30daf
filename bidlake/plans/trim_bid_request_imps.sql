-- Landing rows surviving the three-day purge.
SELECT * FROM bid_request_imps
WHERE NOT coalesce($active AND bid_request_timestamp < TIMESTAMP '$cutoff', FALSE)
