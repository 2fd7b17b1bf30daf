-- Domains with at least $percent percent of a DSP's bids.
WITH summed AS (SELECT dsp_id, placement_domain_key, CAST(sum(bid_count) AS BIGINT) AS n FROM bid_facts GROUP BY ALL)
SELECT dsp_id, placement_domain_key, n AS bid_count, CAST(sum(n) OVER of_dsp AS BIGINT) AS dsp_bid_count,
       n / sum(n) OVER of_dsp AS bid_share
FROM summed
WINDOW of_dsp AS (PARTITION BY dsp_id)
QUALIFY sum(n) OVER of_dsp > 0 AND 100 * n >= $percent * sum(n) OVER of_dsp
