-- Rendered over served impressions per day and DSP.
SELECT event_day, dsp_id, any_value(dsp_name), any_value(is_active), sum(impression_rendered_count)::BIGINT AS rendered,
       sum(server_impression_count)::BIGINT AS served,
       CASE WHEN served > 0 THEN (rendered / served)::DECIMAL(12, 6) END AS adjustment_factor
FROM beacon_facts LEFT JOIN dsp_dim USING (dsp_id) GROUP BY event_day, dsp_id
