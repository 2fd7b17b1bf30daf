"""JSON payload fields as column expressions.

Both logs go through one strict reader: a text counts only if it is one JSON value from start to end.
Anything else gives NULL fields; ``is_invalid_json`` tells such text apart from NULL for quarantining.
Of a repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlake.functions.expressions import parse_wall_timestamp

# Deal id used for imps without any deal (open auction).
NO_DEAL_ID = "[no_deal_id]"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PAYLOAD_TYPE = ("struct<timestamp: string, data: struct<adserverRequestId: string, "
                "experiments: array<struct<label: string, group: string>>>>")


def json_text(text: Column) -> Column:
    """The text if it is one JSON value and nothing else, else NULL.

    Spark's parsers stop after the first value.  So the text is put into an array with its own hash behind it,
    which comes out as the second element only if the text has neither closed the array nor added to it.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "array<string>", STRICT)
    return F.when(F.try_element_at(sealed, F.lit(2)) == seal, text)


def is_invalid_json(text: Column) -> Column:
    """True for non-NULL text that is not JSON."""
    return text.isNotNull() & json_text(text).isNull()


def _quoted_numbers(text: Column, key: str) -> Column:
    """Numbers under ``key`` as text, so that parsing does not change how they are written."""
    return F.regexp_replace(text, rf'(?<!\\)("{key}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


def deal_ids(pmp_json: Column) -> Column:
    """Ids of the ``deals`` array in order, as text (numbers as they are written).

    NULL when the text is NULL, invalid or has no ``deals`` key; empty when
    ``deals`` is empty; a NULL element where a deal has no id.
    """
    deals = F.from_json(_quoted_numbers(json_text(pmp_json), "id"), "struct<deals: array<string>>", STRICT)["deals"]
    return F.transform(deals, lambda d: F.from_json(d, "struct<id: string>", STRICT)["id"])


def payload_fields(src: Column) -> Column:
    """The fields of an ad-server payload as a struct; all NULL for invalid JSON."""
    return F.from_json(json_text(src), PAYLOAD_TYPE, STRICT)


def payload_timestamp(payload: Column) -> Column:
    """``timestamp`` of an ad-server payload, strictly parsed (see parse_wall_timestamp)."""
    return parse_wall_timestamp(payload["timestamp"])


def payload_request_id(payload: Column) -> Column:
    return payload["data"]["adserverRequestId"]


def payload_experiments(payload: Column) -> Column:
    """``data.experiments`` as (label, group) pairs in payload order."""
    return payload["data"]["experiments"]
