"""Declared schemas of the raw inputs, facts, dimensions and outputs.

Tables are read with these schemas rather than inferred ones, so a drifted
file fails loudly at read time instead of silently changing a type.
Timestamps are zone-less UTC wall times (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, B = T.StringType(), T.TimestampNTZType(), T.DateType(), T.LongType(), T.BooleanType()
BID_AMOUNT = T.DecimalType(20, 10)
REVENUE = T.DecimalType(16, 5)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The four impression dimensions shared by requests, facts and the aggregate.
DIMENSIONS = ["placement_domain_key", "country_code", "user_agent_device_category", "user_agent_browser"]

# Grain of the daily deal aggregate.
DEAL_GRAIN = ["event_day", "source_id", "deal_id", *DIMENSIONS]

# Request measures, bid measures and delivery measures of the deal aggregate.
REQUEST_MEASURES = ["bid_request_count", "native_bid_request_count",
                    "video_bid_request_count", "banner_bid_request_count"]
BID_MEASURES = ["bid_count", "bid_amount_usd"]
DELIVERY_MEASURES = ["impression_rendered_count", "server_impression_count", "exchange_gross_revenue_usd"]
DEAL_MEASURES = [*REQUEST_MEASURES, *BID_MEASURES, *DELIVERY_MEASURES]

SCHEMAS: dict[str, T.StructType] = {
    "impression_requests": _struct(
        ("adserver_request_id", S), ("impression_request_timestamp", TS), ("impression_request_hour", TS),
        ("impression_request_day", D), ("publisher_id", L), ("placement_domain_key", S), ("country_code", S),
        ("user_agent_device_category", S), ("user_agent_browser", S), ("is_fraud", B), ("filter_reason", S)),
    "bid_request_imps": _struct(
        ("bid_request_timestamp", TS), ("bid_request_hour", TS), ("bid_request_day", D),
        ("adserver_request_id", S), ("imp_id", S), ("endpoint_source_id", S), ("imp_pmp_json", S),
        ("has_native_bid_request", B), ("has_video_bid_request", B), ("has_banner_bid_request", B)),
    "bid_facts": _struct(
        ("event_hour", TS), ("event_day", D), ("source_id", S), ("deal_id", S),
        *[(c, S) for c in DIMENSIONS], ("dsp_id", L), ("seat_id", S),
        ("bid_count", L), ("bid_amount_usd", BID_AMOUNT)),
    "beacon_facts": _struct(
        ("event_hour", TS), ("event_day", D), ("source_id", S), ("deal_id", S),
        *[(c, S) for c in DIMENSIONS], ("dsp_id", L), ("seat_id", S),
        ("impression_rendered_count", L), ("server_impression_count", L), ("exchange_gross_revenue_usd", REVENUE)),
    "adserver_ingest": _struct(("src", S), ("event_type", S), ("event_hour", TS), ("event_timestamp", TS)),
    "beacon_ingest": _struct(
        ("beacon_id", L), ("event_timestamp", TS), ("adserver_request_id", S), ("beacon_type", S),
        ("source_bucket", S), ("payload", S)),
    "audience_segments": _struct(
        ("adserver_request_id", S), ("segment_id", L), ("segment_provider", S), ("segment_hour", TS)),
    "deal_performance": _struct(
        ("etl_batch_tag", S), ("event_day", D), ("source_id", S), ("deal_id", S), *[(c, S) for c in DIMENSIONS],
        *[(c, L) for c in REQUEST_MEASURES], ("bid_count", L), ("bid_amount_usd", BID_AMOUNT),
        ("impression_rendered_count", L), ("server_impression_count", L), ("exchange_gross_revenue_usd", REVENUE)),
    "seat_bids": _struct(
        ("seat_bid_id", L), ("adserver_request_id", S), ("imp_id", S), ("dsp_id", L), ("seat_id", S), ("deal_id", S),
        ("bid_hour", TS), ("bid_day", D), ("bid_amount_usd", BID_AMOUNT)),
    "bid_errors": _struct(
        ("bid_error_id", L), ("adserver_request_id", S), ("dsp_id", L), ("seat_id", S), ("error_kind", S),
        ("error_hour", TS), ("error_day", D)),
    "auction_wins": _struct(
        ("adserver_request_id", S), ("imp_id", S), ("dsp_id", L), ("seat_id", S), ("user_id", L),
        ("win_hour", TS), ("win_day", D)),
    "bid_request_sample_rates": _struct(("effective_from", TS), ("inverse_sample_rate", L)),
    "batch_src_types": _struct(
        ("etl_batch_tag", S), ("src_type", S), ("record_count", L), ("loaded_at", TS)),
    "dsp_dim": _struct(
        ("dsp_id", L), ("dsp_name", S), ("endpoint_region", S), ("is_active", B), ("created_at", TS)),
    "country_dim": _struct(("country_code", S), ("market_name", S), ("market_tier", T.IntegerType())),
    "placement_domains": _struct(
        ("placement_domain_key", S), ("publisher_id", L), ("domain_category", S), ("is_verified", B)),
}

# Columns the deal aggregate declares NOT NULL; a load that would write a
# NULL into one of them is rejected.
DEAL_REQUIRED = ["etl_batch_tag", "event_day", "source_id", "deal_id", "placement_domain_key",
                 "bid_request_count", "bid_count", "impression_rendered_count", "server_impression_count"]

ASSIGNMENT_LOG = _struct(
    ("experiment_assignment_timestamp", TS), ("experiment_assignment_hour", TS),
    ("experiment_assignment_day", TS), ("etl_batch_tag", S), ("adserver_request_id", S),
    ("experiment_label", S), ("experiment_group", S))

GROUP_LABELS = T.StructType([
    T.StructField("experiment_assignment_hour", TS, True),
    T.StructField("adserver_request_id", S, True),
    T.StructField("experiment_group_labels", T.ArrayType(S, False), True),
])
