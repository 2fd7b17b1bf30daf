-- Load-log rows surviving the purge by batch tag.
SELECT * FROM batch_src_types
WHERE NOT coalesce($active AND etl_batch_tag < '${cutoff}T00:00:00', FALSE)
