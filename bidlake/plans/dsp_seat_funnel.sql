-- Every (day, DSP, seat) that occurs, with each measure counted on its own.
WITH b AS (SELECT DISTINCT ON (seat_bid_id) * FROM seat_bids),
e AS (SELECT DISTINCT ON (bid_error_id) * FROM bid_errors),
w AS (SELECT DISTINCT ON (adserver_request_id) * FROM auction_wins),
s AS (SELECT DISTINCT ON (beacon_id) * FROM beacon_ingest),
k AS (SELECT bid_day AS d, dsp_id, seat_id FROM b UNION SELECT error_day, dsp_id, seat_id FROM e
      UNION SELECT win_day, dsp_id, seat_id FROM w)
SELECT k.d AS event_day, k.dsp_id, k.seat_id, (SELECT any_value(dsp_name) FROM dsp_dim x WHERE x.dsp_id = k.dsp_id) AS dsp_name,
       coalesce(bb.n, 0), coalesce(bb.usd, 0), coalesce(bb.r, 0), coalesce(ee.n, 0), coalesce(ww.n, 0),
       coalesce(ss.r, 0), coalesce(ss.c, 0)
FROM k
LEFT JOIN (SELECT bid_day, dsp_id, seat_id, count(*) n, sum(bid_amount_usd) usd, count(DISTINCT adserver_request_id) r
           FROM b GROUP BY ALL) bb ON bb.bid_day = k.d AND bb.dsp_id = k.dsp_id AND bb.seat_id IS NOT DISTINCT FROM k.seat_id
LEFT JOIN (SELECT error_day, dsp_id, seat_id, count(*) n FROM e GROUP BY ALL) ee
       ON ee.error_day = k.d AND ee.dsp_id = k.dsp_id AND ee.seat_id IS NOT DISTINCT FROM k.seat_id
LEFT JOIN (SELECT win_day, dsp_id, seat_id, count(*) n FROM w GROUP BY ALL) ww
       ON ww.win_day = k.d AND ww.dsp_id = k.dsp_id AND ww.seat_id IS NOT DISTINCT FROM k.seat_id
LEFT JOIN (SELECT win_day, dsp_id, seat_id, count(*) FILTER (beacon_type = 'rendered') r, count(*) FILTER (beacon_type = 'click') c
           FROM s JOIN w USING (adserver_request_id) GROUP BY ALL) ss
       ON ss.win_day = k.d AND ss.dsp_id = k.dsp_id AND ss.seat_id IS NOT DISTINCT FROM k.seat_id
