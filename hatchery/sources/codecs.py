"""Keyed JSON records <-> typed rows.

Decoding parses each value once with ``from_json`` into variant fields, which
keeps every field's JSON type, so "is a string" is a real check rather than a
cast.  Parsing is strict: single quotes, NaN, truncated text, non-objects and
text after the closing brace are rejects.  Records that fail go to a
``rejects`` DataFrame with their raw value, never silently dropped.

Encoding writes every field, nulls as JSON null, times as
'yyyy-MM-dd HH:mm:ss.SSS' in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.functions import ORDER_STATUSES, format_event_time, parse_event_time

ORDERS_TOPIC = "orders"
COURIERS_TOPIC = "courier_locations"
ROUTES_TOPIC = "location_routes"

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}
_ENDS_AN_OBJECT = r"\}\s*$"


@dataclass
class Decoded:
    """Typed rows and the records that could not be decoded."""

    rows: DataFrame
    rejects: DataFrame


def topic_records(raw: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; stored copies of a (partition, offset) count once.

    Copies collapse in a grouped step that combines map-side, so a record
    stored many times costs one row per task before the shuffle.
    """
    return raw.filter(F.col("topic") == topic).dropDuplicates(["log_partition", "log_offset"])


def _parse(value: Column, fields: list[str]) -> Column:
    schema = ", ".join(f"`{f}` variant" for f in fields) + ", _corrupt string"
    return F.from_json(value, schema, _STRICT)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_json_type(v) == "STRING", F.lit(False))


def _is_object(parsed: Column, value: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    The parser stops after the first value, so the text is also parsed as a part
    of an array and of an object.  Whatever could follow the value in one of them
    is an error in the other.
    """
    in_array = F.from_json(F.concat(F.lit("["), value, F.lit(",1]")), "array<string>")
    in_object = F.from_json(F.concat(F.lit('{"v":'), value, F.lit(',"z":1}')), "z int")
    alone = (F.size(in_array) == 2) & (F.get(in_array, F.lit(1)) == "1") & (in_object["z"] == 1)
    return parsed["_corrupt"].isNull() & parsed.isNotNull() & value.rlike(_ENDS_AN_OBJECT) & F.coalesce(alone, F.lit(False))


def _text(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def _valid_order(p: Column, value: Column) -> Column:
    known = _is_string(p["status"]) & F.coalesce(_text(p["status"]).isin(*ORDER_STATUSES), F.lit(False))
    return _is_object(p, value) & _is_string(p["id"]) & _is_string(p["deliveryLocation"]) & known & _valid_time(p["eventTime"])


def _valid_courier(p: Column, value: Column) -> Column:
    place = F.coalesce(_json_type(p["location"]), F.lit("VOID")).isin("STRING", "VOID")
    return _is_object(p, value) & _is_string(p["bunnyName"]) & place & _valid_time(p["eventTime"])


def _valid_route(p: Column, value: Column) -> Column:
    streets = F.coalesce(_json_type(p["route"]).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    named = F.forall(F.try_variant_get(p["route"], "$", "array<string>"), lambda street: street.isNotNull())
    return _is_object(p, value) & _is_string(p["location"]) & streets & F.coalesce(named, F.lit(False))


def _valid_time(v: Column) -> Column:
    return _is_string(v) & parse_event_time(_text(v)).isNotNull()


def check_records(raw: DataFrame) -> DataFrame:
    """Every record of every topic once, with its number of stored copies and whether it decodes.

    Adds ``copies`` and ``decoded`` (null for a deletion).  All topics are read and
    parsed in one pass; no record of an unknown topic decodes.
    """
    row = F.struct("record_value", "record_key", "record_time")
    once = raw.groupBy("topic", "log_partition", "log_offset").agg(F.count("*").alias("copies"), F.first(row).alias("r"))
    fields = ["id", "deliveryLocation", "eventTime", "status", "bunnyName", "location", "route"]
    parsed = once.select("topic", "log_partition", "log_offset", "copies", "r.*").withColumn("p", _parse(F.col("record_value"), fields))
    value, topic = F.col("record_value"), F.col("topic")
    rules = {ORDERS_TOPIC: _valid_order, COURIERS_TOPIC: _valid_courier, ROUTES_TOPIC: _valid_route}
    decoded = F.lit(False)
    for name, rule in rules.items():
        decoded = F.when(topic == name, F.coalesce(rule(F.col("p"), value), F.lit(False))).otherwise(decoded)
    return parsed.withColumn("decoded", F.when(value.isNotNull(), decoded)).drop("p")


def decode_orders(records: DataFrame) -> Decoded:
    """Order records -> (log_partition, log_offset, order_id, location,
    event_time, status, courier, distance), plus rejects.

    Valid: a strict JSON object whose id, deliveryLocation and status are
    strings, status one of the four, and eventTime valid time text.  courier
    is the first element of bunny; distance is 0 if missing or null, and null if
    it is not a whole number.  Deletions (null
    values) are neither rows nor rejects.
    """
    live = records.filter(F.col("record_value").isNotNull())
    p = _parse(F.col("record_value"), ["id", "deliveryLocation", "eventTime", "status", "bunny", "distance"])
    parsed = live.select("log_partition", "log_offset", "record_value", p.alias("p"))
    v = F.col("p")
    event_time = F.when(_is_string(v["eventTime"]), parse_event_time(_text(v["eventTime"])))
    courier = F.when(
        F.coalesce(_json_type(v["bunny"]).startswith("ARRAY"), F.lit(False)),
        F.try_variant_get(v["bunny"], "$[0]", "string"),
    )
    typed = parsed.select(
        "log_partition",
        "log_offset",
        "record_value",
        _is_object(v, F.col("record_value")).alias("__object"),
        F.when(_is_string(v["id"]), _text(v["id"])).alias("order_id"),
        F.when(_is_string(v["deliveryLocation"]), _text(v["deliveryLocation"])).alias("location"),
        event_time.alias("event_time"),
        F.when(_is_string(v["status"]), _text(v["status"])).alias("status"),
        courier.alias("courier"),
        F.when(F.coalesce(_json_type(v["distance"]), F.lit("VOID")) == "VOID", F.lit(0))
        .otherwise(F.try_variant_get(v["distance"], "$", "int"))
        .alias("distance"),
    )
    ok = (
        F.col("__object")
        & F.col("order_id").isNotNull()
        & F.col("location").isNotNull()
        & F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
        & F.col("event_time").isNotNull()
    )
    marked = typed.withColumn("__ok", ok)
    rows = marked.filter("__ok").select(
        "log_partition", "log_offset", "order_id", "location", "event_time", "status", "courier", "distance"
    )
    rejects = marked.filter(~F.col("__ok")).select("log_partition", "log_offset", "record_value")
    return Decoded(rows, rejects)


def decode_couriers(records: DataFrame) -> Decoded:
    """Courier records -> (log_partition, log_offset, courier, location,
    event_time), plus rejects.  Extra fields such as '$type' are ignored;
    location may be a string, null or missing."""
    live = records.filter(F.col("record_value").isNotNull())
    p = _parse(F.col("record_value"), ["bunnyName", "location", "eventTime"])
    parsed = live.select("log_partition", "log_offset", "record_value", p.alias("p"))
    v = F.col("p")
    loc_type = _json_type(v["location"])
    typed = parsed.select(
        "log_partition",
        "log_offset",
        "record_value",
        _is_object(v, F.col("record_value")).alias("__object"),
        F.when(_is_string(v["bunnyName"]), _text(v["bunnyName"])).alias("courier"),
        (loc_type.isNull() | loc_type.isin("STRING", "VOID")).alias("__loc_ok"),
        F.when(loc_type == "STRING", _text(v["location"])).alias("location"),
        F.when(_is_string(v["eventTime"]), parse_event_time(_text(v["eventTime"]))).alias("event_time"),
    )
    ok = F.col("__object") & F.col("courier").isNotNull() & F.col("__loc_ok") & F.col("event_time").isNotNull()
    marked = typed.withColumn("__ok", ok)
    rows = marked.filter("__ok").select("log_partition", "log_offset", "courier", "location", "event_time")
    rejects = marked.filter(~F.col("__ok")).select("log_partition", "log_offset", "record_value")
    return Decoded(rows, rejects)


def decode_routes(records: DataFrame) -> Decoded:
    """Route records -> (log_partition, log_offset, location, route).

    The location comes from the record key.  A null value is a deletion and
    decodes to a null route; other values must be objects with a string
    location and an array of strings as route.
    """
    key = F.from_json(F.col("record_key"), "location string")
    p = _parse(F.col("record_value"), ["location", "route"])
    parsed = records.select(
        "log_partition", "log_offset", "record_value", key["location"].alias("location"), p.alias("p")
    )
    v = F.col("p")
    route_type = _json_type(v["route"])
    deletion = F.col("record_value").isNull()
    route = F.try_variant_get(v["route"], "$", "array<string>")
    value_ok = (
        _is_object(v, F.col("record_value"))
        & _is_string(v["location"])
        & F.coalesce(route_type.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
        & F.coalesce(F.forall(route, lambda street: street.isNotNull()), F.lit(False))
    )
    marked = parsed.withColumn("__ok", deletion | value_ok).withColumn("route", F.when(~deletion, route))
    rows = marked.filter("__ok").select("log_partition", "log_offset", "location", "route")
    rejects = marked.filter(~F.col("__ok")).select("log_partition", "log_offset", "record_value")
    return Decoded(rows, rejects)


def current_orders_from_records(records: DataFrame) -> DataFrame:
    """Current order table from raw order records.

    Per key (the id of the record key), the deletion or valid record with the
    highest offset wins; rejects are skipped as if absent; a winning deletion
    removes the order.
    """
    keyed = records.withColumn("__key", F.from_json(F.col("record_key"), "id string")["id"])
    decoded = decode_orders(keyed).rows.select(
        "log_partition", "log_offset", "location", "event_time", "status", "courier", "distance"
    )
    deletions = keyed.filter(F.col("record_value").isNull()).select(
        "log_partition", "log_offset", F.lit(True).alias("__deleted")
    )
    valid = keyed.select("log_partition", "log_offset", "__key").join(decoded, ["log_partition", "log_offset"])
    dels = keyed.select("log_partition", "log_offset", "__key").join(deletions, ["log_partition", "log_offset"])
    candidates = valid.withColumn("__deleted", F.lit(False)).unionByName(dels, allowMissingColumns=True)
    payload = ["location", "event_time", "status", "courier", "distance", "log_offset", "__deleted"]
    latest = candidates.groupBy("__key").agg(
        F.max_by(F.struct(*payload), F.col("log_offset")).alias("r")
    )
    return latest.filter(~F.col("r.__deleted")).select(
        F.col("__key").alias("order_id"),
        *[F.col("r." + c).alias(c) for c in ["location", "event_time", "status", "courier", "distance", "log_offset"]],
    )


def order_key() -> "F.Column":
    """The record key of an order row: {"id": order_id}."""
    return F.to_json(F.struct(F.col("order_id").alias("id")), {"ignoreNullFields": "false"})


def order_value() -> "F.Column":
    """The record value of an order row: every field, nulls as JSON null."""
    value = F.struct(
        F.col("order_id").alias("id"),
        F.col("location").alias("deliveryLocation"),
        format_event_time("event_time").alias("eventTime"),
        F.col("status").alias("status"),
        F.col("courier").alias("bunny"),
        F.col("distance").alias("distance"),
    )
    return F.to_json(value, {"ignoreNullFields": "false"})


def encode_orders(log: DataFrame) -> DataFrame:
    """Order rows -> (seq, record_key, record_value): key {"id": ...}, value
    with id, deliveryLocation, eventTime, status, bunny and distance."""
    return log.select("seq", order_key().alias("record_key"), order_value().alias("record_value"))


def encode_couriers(log: DataFrame) -> DataFrame:
    """Courier rows -> (seq, record_key, record_value): key {"bunnyName": ...},
    value with bunnyName, location and eventTime."""
    value = F.struct(
        F.col("courier").alias("bunnyName"),
        F.col("location").alias("location"),
        format_event_time("event_time").alias("eventTime"),
    )
    return log.select(
        "seq",
        F.to_json(F.struct(F.col("courier").alias("bunnyName")), {"ignoreNullFields": "false"}).alias("record_key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("record_value"),
    )


# Schema of order values when reading our own records back: all six fields,
# eventTime as text.
ORDER_VALUE_SCHEMA = (
    "id string, deliveryLocation string, eventTime string, status string, bunny array<string>, distance int"
)


def read_order_values(records: DataFrame) -> DataFrame:
    """Order values written by ``encode_orders`` -> typed order columns
    (order_id, location, event_time, status, courier, distance), unchanged."""
    v = F.from_json(F.col("record_value"), ORDER_VALUE_SCHEMA, {"mode": "FAILFAST"})
    return records.withColumn("__v", v).select(
        "*",
        F.col("__v.id").alias("order_id"),
        F.col("__v.deliveryLocation").alias("location"),
        parse_event_time(F.col("__v.eventTime")).alias("event_time"),
        F.col("__v.status").alias("status"),
        F.col("__v.bunny").alias("courier"),
        F.col("__v.distance").alias("distance"),
    ).drop("__v")
