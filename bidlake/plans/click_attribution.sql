-- Every click beside all earlier renders of its user, of which the latest is kept.
WITH seen AS (
    SELECT b.*, w.user_id, w.dsp_id, w.seat_id
    FROM (SELECT DISTINCT ON (beacon_id) * FROM beacon_ingest) b
    LEFT JOIN (SELECT DISTINCT ON (adserver_request_id) * FROM auction_wins) w USING (adserver_request_id)
), pairs AS (
    SELECT c.beacon_id AS click_beacon_id, c.event_timestamp AS click_timestamp, c.user_id,
           r.beacon_id AS render_beacon_id, r.event_timestamp AS render_timestamp, r.dsp_id AS render_dsp_id,
           r.seat_id AS render_seat_id
    FROM seen c
    LEFT JOIN seen r ON r.beacon_type = 'rendered' AND r.user_id = c.user_id AND r.event_timestamp < c.event_timestamp
    WHERE c.beacon_type = 'click'
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY click_beacon_id ORDER BY render_timestamp DESC NULLS LAST, render_beacon_id DESC) = 1
