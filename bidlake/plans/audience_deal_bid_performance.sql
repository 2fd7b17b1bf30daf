-- Daily sampled requests per deal and audience segment.
WITH deals AS (
    SELECT DISTINCT i.bid_request_day, coalesce(e.deal_id, '[no_deal_id]') AS deal_id, i.adserver_request_id
    FROM (SELECT *, CASE WHEN json_valid(imp_pmp_json) THEN imp_pmp_json END AS pmp FROM bid_request_imps) i
    LEFT JOIN LATERAL (
        SELECT json_extract_string(x.value, '$$.id') AS deal_id
        FROM json_each(CASE WHEN json_type(i.pmp, '$$.deals') = 'ARRAY' THEN i.pmp END, '$$.deals') x
    ) e ON TRUE
), segs AS (SELECT DISTINCT adserver_request_id, segment_id FROM audience_segments)
SELECT d.bid_request_day, d.deal_id, s.segment_id,
       CAST(count(DISTINCT d.adserver_request_id) * $rate AS BIGINT) AS bid_request_count
FROM deals d JOIN segs s ON d.adserver_request_id = s.adserver_request_id
GROUP BY ALL
