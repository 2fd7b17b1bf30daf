-- Country codes of impressions and facts with no exact match in the country dimension.
WITH c AS (
    SELECT 'impression_requests' AS source_table, country_code FROM impression_requests
    UNION ALL SELECT 'bid_facts', country_code FROM bid_facts
    UNION ALL SELECT 'beacon_facts', country_code FROM beacon_facts
)
SELECT source_table, country_code, count(*) AS row_count
FROM c
WHERE country_code IS NOT NULL
  AND country_code NOT IN (SELECT country_code FROM country_dim WHERE country_code IS NOT NULL)
GROUP BY ALL
