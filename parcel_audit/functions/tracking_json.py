"""Carrier tracking responses stored as JSON text.

A response nests ``trackResponse.shipment[].package[].activity[].status``.
Bodies are parsed inside the JVM with ``from_json``: once against a typed
schema for the values, and once as a key/value map to tell a valid JSON object
from broken text and a missing key from a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit.functions.text import col_of

STATUS_FIELDS = "type string, description string, code string, statusCode string"

RESPONSE_SCHEMA = (
    "trackResponse struct<shipment: array<struct<inquiryNumber: string, package: array<struct<"
    "trackingNumber: string, "
    "currentStatus: struct<code: string, description: string>, "
    "deliveryDate: array<struct<type: string, date: string>>, "
    f"activity: array<struct<status: struct<{STATUS_FIELDS}>, date: string, time: string>>"
    ">>>>>"
)


# Narrower schemas for single uses: fewer fields to build per body (Spark cannot
# prune fields inside nested arrays by itself).
ACTIVITY_STATUS_SCHEMA = (
    "trackResponse struct<shipment: array<struct<package: array<struct<"
    "activity: array<struct<status: struct<type: string, description: string, code: string>>>>>>>>"
)
CURRENT_STATUS_SCHEMA = (
    "trackResponse struct<shipment: array<struct<package: array<struct<"
    "currentStatus: struct<code: string, description: string>>>>>>"
)
LABEL_DATE_SCHEMA = (
    "trackResponse struct<shipment: array<struct<package: array<struct<"
    "currentStatus: struct<description: string>, "
    "activity: array<struct<status: struct<type: string, code: string>, date: string>>>>>>>"
)


def parse_response(body: str | Column, schema: str = RESPONSE_SCHEMA) -> Column:
    """The body against a typed response schema (NULL fields where absent)."""
    return F.from_json(col_of(body), schema)


def json_object(text: str | Column) -> Column:
    """Keys of a JSON object with each value as raw JSON text; NULL unless a valid object."""
    return F.from_json(col_of(text), "map<string,string>")


def json_keys(text: str | Column) -> Column:
    """Top-level keys of a JSON object; NULL unless the whole text is one valid object.

    The parser stops after the first object. Text after it would break both an
    array and an object built around it, whatever bracket it closes.
    """
    c = col_of(text)
    in_array = F.json_array_length(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), c, F.lit("}"))))
    return F.when((in_array == 1) & (in_object == 1), F.json_object_keys(c))


def json_array(text: str | Column) -> Column:
    """Elements of a JSON array as raw JSON text; NULL unless a valid array."""
    return F.from_json(col_of(text), "array<string>")


def has_key(obj: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def first_package(parsed: Column) -> Column:
    """``trackResponse.shipment[0].package[0]`` of a typed parse (NULL when absent)."""
    shipment = F.get(parsed.getField("trackResponse").getField("shipment"), 0)
    return F.get(shipment.getField("package"), 0)
