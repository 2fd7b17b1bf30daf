-- Distinct segments counted anew for every period.
WITH imps AS (
    SELECT bid_request_day AS day, adserver_request_id, CASE WHEN json_valid(imp_pmp_json) THEN imp_pmp_json END AS pmp
    FROM bid_request_imps
), deals AS (
    SELECT DISTINCT day, adserver_request_id, coalesce(deal, '[no_deal_id]') AS deal_id
    FROM imps LEFT JOIN LATERAL (
        SELECT json_extract_string(d.value, '$$.id') AS deal
        FROM json_each(CASE WHEN json_type(pmp, '$$.deals') = 'ARRAY' THEN pmp END, '$$.deals') d) ON TRUE
), days AS (SELECT DISTINCT day FROM imps)
SELECT deal_id, f.day AS first_day, l.day AS last_day, count(DISTINCT segment_id) AS segment_count
FROM days f JOIN days l ON f.day <= l.day
JOIN deals d ON d.day BETWEEN f.day AND l.day
JOIN audience_segments s USING (adserver_request_id)
GROUP BY ALL
