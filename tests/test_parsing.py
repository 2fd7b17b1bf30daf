"""Parsing of raw imps and landing rows: reference SQL and the quarantine split."""

import pytest
from pyspark.sql import functions as F

from bidlake.plans import experiments as ex
from bidlake.functions import json as fields
from bidlake.plans import parsing
from bidlake.session import new_work_dir
from bidlake.sources.tables import read_table
from tests.util import assert_same_rows, duck

PARSE_LANDING_SQL = """
SELECT src, event_type, event_hour, event_timestamp,
       CASE WHEN regexp_full_match(json_extract_string(src, '$.timestamp'),
                                   '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
            THEN try_cast(replace(json_extract_string(src, '$.timestamp'), ' ', 'T') AS TIMESTAMP) END,
       json_extract_string(src, '$.data.adserverRequestId'),
       CASE WHEN json_type(src, '$.data.experiments') = 'ARRAY' THEN
            list_transform(CAST(json_extract(src, '$.data.experiments') AS JSON[]),
                           lambda e: {'label': json_extract_string(e, '$.label'),
                                 'group': json_extract_string(e, '$.group')}) END
FROM adserver_ingest
"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_parse_imps(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = parsing.run_parse_bid_request_imps(spark, root).collect()
    assert_same_rows(got, duck(root, parsing.PARSE_IMPS_SQL), "parsed")
    parsed = parsing.parse_bid_request_imps(read_table(spark, root, "bid_request_imps"))
    good, bad = parsing.write_parsed_imps(parsed, new_work_dir(spark, "parse-test"))
    quarantine = spark.read.parquet(bad).select(*parsing.IMP_COLUMNS)
    assert_same_rows(quarantine.collect(), duck(root, parsing.QUARANTINE_IMPS_SQL), "quarantine")
    assert spark.read.parquet(good).count() + quarantine.count() == parsed.count()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_parse_landing(spark, scale, request):
    root = request.getfixturevalue(scale)
    parsed, quarantine = ex.parse_adserver_ingest(read_table(spark, root, "adserver_ingest"))
    rows = [(*r[:4], r[4], r[5], None if r[6] is None else [(e["label"], e["group"]) for e in r[6]])
            for r in parsed.collect()]
    ref = [(*r[:6], None if r[6] is None else [(e["label"], e["group"]) for e in r[6]])
           for r in duck(root, PARSE_LANDING_SQL)]
    assert_same_rows(rows, ref, "landing")


#: Marketplace texts and their deal ids; "invalid" for text that is not JSON.
DEALS = {
    None: None, '{"deals": [{"id": " A b "}]} ': [" A b "], '{"deals": []}': [], "{}": None, '{"deals": null}': None, "7": None,
    '{"deals": [{"id": 1.50}, {"id": 1e3}, {"id" : -0}, {"id": 12345678901234567890123}]}': ["1.50", "1e3", "-0", "12345678901234567890123"],
    '{"deals": [{"id": null}, {}, 5, null, {"id": "q\\"\\u00e9"}, {"id": true}]}': [None, None, None, None, 'q"é', "true"],
    '{"deals": [{"id": "said \\"id\\": 1.50"}]}': ['said "id": 1.50'],
    '{"deals": [{"id": "a"}], "deals": [{"id": "b", "id": "c"}]}': ["c"],
    '{"deals": [{"id": "a"}]} x': "invalid", '{"deals": [{"id": "a"}]} ] x': "invalid", '{"deals": []}, {"deals": []}': "invalid",
    '{"deals": [{"id": "a"}': "invalid", "": "invalid", "{'deals': []}": "invalid", '{"deals": [{"id": 01}]}': "invalid",
}


def test_deal_ids_of_odd_texts(spark):
    rows = spark.createDataFrame([(t,) for t in DEALS], "t string").select(
        "t", fields.deal_ids(F.col("t")).alias("ids"), fields.is_invalid_json(F.col("t")).alias("invalid")).collect()
    assert {r.t: "invalid" if r.invalid else r.ids for r in rows} == DEALS and all(r.ids is None for r in rows if r.invalid)


def test_payloads_of_odd_texts(spark):
    """The same reader serves the ad-server log: text after the payload makes it invalid, a repeated key does not."""
    payload = '{"timestamp": "2026-03-02T01:02:03", "data": {"adserverRequestId": "r", "experiments": [{"label": "l"}, null]}}'
    texts = {payload: True, payload + " x": False, payload + " ] x": False, '{"a": 1, ' + payload[1:-1] + ', "a": 2}': True}
    raw = spark.createDataFrame([(t, "e", None, None) for t in texts],
                                "src string, event_type string, event_hour timestamp_ntz, event_timestamp timestamp_ntz")
    parsed, quarantine = ex.parse_adserver_ingest(raw)
    assert {r.src for r in quarantine.collect()} == {t for t, valid in texts.items() if not valid}
    for r in parsed.collect():
        fine = texts[r.src]
        assert (r.payload_timestamp is not None, r.adserver_request_id) == (fine, "r" if fine else None)
        assert (r.experiments is not None) == fine
