-- Exact distinct requests per day and deal (the estimate's target).
WITH deals AS (
    SELECT DISTINCT i.bid_request_day, coalesce(e.deal_id, '[no_deal_id]') AS deal_id, i.adserver_request_id
    FROM (SELECT *, CASE WHEN json_valid(imp_pmp_json) THEN imp_pmp_json END AS pmp FROM bid_request_imps) i
    LEFT JOIN LATERAL (
        SELECT json_extract_string(x.value, '$$.id') AS deal_id
        FROM json_each(CASE WHEN json_type(i.pmp, '$$.deals') = 'ARRAY' THEN i.pmp END, '$$.deals') x
    ) e ON TRUE
)
SELECT bid_request_day, deal_id, count(DISTINCT adserver_request_id) AS exact_requests
FROM deals GROUP BY ALL
