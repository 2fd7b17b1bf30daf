SELECT DISTINCT s.deal_id, w.win_hour, w.user_id
FROM auction_wins w JOIN seat_bids s USING (adserver_request_id, imp_id, dsp_id, seat_id)
WHERE w.user_id IS NOT NULL AND s.deal_id IS NOT NULL
  AND EXISTS (FROM beacon_ingest b WHERE b.adserver_request_id = w.adserver_request_id AND b.beacon_type = 'rendered')
