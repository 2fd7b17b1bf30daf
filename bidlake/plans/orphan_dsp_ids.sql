-- DSP ids of the bid and delivery facts that the DSP dimension does not know.
WITH ids AS (SELECT dsp_id FROM bid_facts UNION SELECT dsp_id FROM beacon_facts)
SELECT i.dsp_id,
       (SELECT count(*) FROM bid_facts b WHERE b.dsp_id = i.dsp_id) AS bid_fact_rows,
       (SELECT count(*) FROM beacon_facts c WHERE c.dsp_id = i.dsp_id) AS beacon_fact_rows
FROM ids i
WHERE i.dsp_id IS NOT NULL AND i.dsp_id NOT IN (SELECT dsp_id FROM dsp_dim WHERE dsp_id IS NOT NULL)
