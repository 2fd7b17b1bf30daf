-- Users per day, DSP and exact number of rendered impressions, and those with at least as many.
WITH per_user AS (
    SELECT w.win_day, w.dsp_id, w.user_id, count(DISTINCT b.beacon_id) AS frequency
    FROM beacon_ingest b JOIN (SELECT DISTINCT ON (adserver_request_id) * FROM auction_wins) w USING (adserver_request_id)
    WHERE b.beacon_type = 'rendered' AND w.user_id IS NOT NULL GROUP BY ALL)
SELECT win_day, dsp_id, frequency, count(*) AS user_count,
       (SELECT count(*) FROM per_user m WHERE m.win_day = p.win_day AND m.dsp_id = p.dsp_id AND m.frequency >= p.frequency)
FROM per_user p GROUP BY ALL
