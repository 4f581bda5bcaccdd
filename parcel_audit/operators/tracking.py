"""Tracking responses: label-only classification, status extraction and outcome routing.

A shipment is *label-only* when the carrier's record for it holds exactly one
activity and that activity is the label-created event: the label was billed but
the carrier never received the package, so the charge can be disputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.text import strip_ws
from parcel_audit.functions.tracking_json import (
    ACTIVITY_STATUS_SCHEMA,
    CURRENT_STATUS_SCHEMA,
    first_package,
    json_keys,
    parse_response,
)

# The label-created event that marks a label-only shipment: status description,
# status code and status type, as the carrier reports them.
LABEL_CREATED_DESCRIPTION = "Shipper created a label, UPS has not received the package yet."
LABEL_CREATED_CODE = "MP"
LABEL_CREATED_TYPE = "M"

# Classification reasons.
REASON_PARSE_ERROR = "Error parsing response"
REASON_NO_SHIPMENT = "No shipment data found"
REASON_NO_PACKAGE = "No package data found"
REASON_NO_ACTIVITY = "No activity data found"
REASON_MATCH = "Matches label-only criteria exactly"

UNKNOWN = "Unknown"

OUTCOME_LABEL_ONLY = "label_only"
OUTCOME_EXCLUDED = "excluded"
OUTCOME_ERROR = "error"


def _size(c):
    return F.coalesce(F.size(c), F.lit(0))


def with_label_only(responses: DataFrame, body: str = "response_body") -> DataFrame:
    """Add ``is_label_only`` and ``reason`` by the single-activity label-created rule.

    Only the first shipment's first package counts. The first matching step
    decides: unreadable body, no shipment, no package, no activity, an activity
    count other than one, another description, another code or type, else a match.
    """
    keys = F.col("_keys")
    parsed = F.col("_parsed")
    # a trackResponse that is JSON null or not an object reads as NULL in the typed parse
    bad_shape = F.coalesce(F.array_contains(keys, "trackResponse"), F.lit(False)) & \
        parsed.getField("trackResponse").isNull()
    shipments = parsed.getField("trackResponse").getField("shipment")
    packages = F.get(shipments, 0).getField("package")
    activities = F.get(packages, 0).getField("activity")
    status = F.get(activities, 0).getField("status")
    status_at = "$.trackResponse.shipment[0].package[0].activity[0].status"
    description = F.coalesce(strip_ws(status.getField("description")), F.lit(""))
    code = F.coalesce(status.getField("code"), F.lit(""))
    type_ = F.coalesce(status.getField("type"), F.lit(""))
    n = _size(activities)
    at = "$.trackResponse.shipment"

    def other_shape(level: F.Column, path: str) -> F.Column:
        """The level is there but isn't an array or object as expected, which the typed parse reads as NULL."""
        return level.isNull() & F.get_json_object(F.col(body), path).isNotNull()

    reason = (
        F.when(keys.isNull() | bad_shape | other_shape(shipments, at), F.lit(REASON_PARSE_ERROR))
        .when(_size(shipments) == 0, F.lit(REASON_NO_SHIPMENT))
        .when(other_shape(packages, f"{at}[0].package"), F.lit(REASON_PARSE_ERROR))
        .when(_size(packages) == 0, F.lit(REASON_NO_PACKAGE))
        .when(other_shape(activities, f"{at}[0].package[0].activity"), F.lit(REASON_PARSE_ERROR))
        .when(n == 0, F.lit(REASON_NO_ACTIVITY))
        .when(n != 1, F.format_string("Has %d activity records (expected exactly 1)", n))
        .when(other_shape(status, status_at), F.lit(REASON_PARSE_ERROR))
        .when(description != F.lit(LABEL_CREATED_DESCRIPTION),
              F.format_string("Different status description: '%s'", description))
        .when((code != F.lit(LABEL_CREATED_CODE)) | (type_ != F.lit(LABEL_CREATED_TYPE)),
              F.format_string("Description matches but code/type differs: %s/%s", code, type_))
        .otherwise(F.lit(REASON_MATCH))
    )
    return (
        responses.withColumn("_keys", json_keys(F.col(body)))
        .withColumn("_parsed", parse_response(F.col(body), ACTIVITY_STATUS_SCHEMA))
        .withColumn("reason", reason)
        .withColumn("is_label_only", F.col("reason") == F.lit(REASON_MATCH))
        .drop("_keys", "_parsed")
    )


def classify_label_only(responses: DataFrame) -> DataFrame:
    """One row per stored response with a body: lookup id, label-only flag and reason."""
    return (
        with_label_only(responses.where(F.col("response_body").isNotNull()))
        .select("lookup_id", "is_label_only", "reason")
    )


def _key_present(body: F.Column, path: str, key: str) -> F.Column:
    """Whether the object at JSON ``path`` has ``key`` (only evaluated where a level is absent)."""
    return F.coalesce(F.array_contains(json_keys(F.get_json_object(body, path)), key), F.lit(False))


def with_first_activity(responses: DataFrame) -> DataFrame:
    """Add the first activity's description, code and type, as the label-only CSV reports them.

    Along ``shipment[0].package[0].activity[0]`` a missing key stands for a list
    with one empty object (giving '' fields), while an empty list, a JSON null,
    a NULL body or broken JSON gives 'Unknown' for all three. One typed parse
    reads the values; where a level reads as NULL, a key scan of the enclosing
    object tells a missing key from a JSON null, so those extra reads happen
    only on the rare rows that need them.
    """
    body = F.col("response_body")
    keys, parsed = F.col("_keys"), F.col("_parsed")
    track = parsed.getField("trackResponse")
    ships = track.getField("shipment")
    ship0 = F.get(ships, 0)
    pkgs = ship0.getField("package")
    pkg0 = F.get(pkgs, 0)
    acts = pkg0.getField("activity")
    act0 = F.get(acts, 0)

    def level(arr, first, path, key, then):
        """Outcome at one level: 'blank' for a missing key, 'unknown' for null/empty/non-object."""
        return (
            F.when(arr.isNull(), F.when(_key_present(body, path, key), F.lit("unknown")).otherwise(F.lit("blank")))
            .when(F.size(arr) == 0, F.lit("unknown"))
            .when(first.isNull(), F.lit("unknown"))
            .otherwise(then)
        )

    state = (
        F.when(keys.isNull(), F.lit("unknown"))
        .when(~F.array_contains(keys, "trackResponse"), F.lit("blank"))
        .when(track.isNull(), F.lit("unknown"))
        .otherwise(level(ships, ship0, "$.trackResponse", "shipment",
                         level(pkgs, pkg0, "$.trackResponse.shipment[0]", "package",
                               level(acts, act0, "$.trackResponse.shipment[0].package[0]", "activity",
                                     F.lit("ok")))))
    )
    status = act0.getField("status")

    def field(name: str, strip: bool = False):
        value = status.getField(name)
        value = strip_ws(value) if strip else value
        return (F.when(F.col("_state") == "unknown", F.lit(UNKNOWN))
                .when(F.col("_state") == "blank", F.lit(""))
                .otherwise(F.coalesce(value, F.lit(""))))

    return (
        responses.withColumn("_keys", json_keys(body))
        .withColumn("_parsed", parse_response(body, ACTIVITY_STATUS_SCHEMA))
        .withColumn("_state", state)
        .withColumns({
            "status_description": field("description", strip=True),
            "status_code": field("code"),
            "status_type": field("type"),
        })
        .drop("_keys", "_parsed", "_state")
    )


def first_activity_status(responses: DataFrame) -> DataFrame:
    """One row per stored response: the first activity's description, code and type."""
    return with_first_activity(responses).select("lookup_id", "status_description", "status_code", "status_type")


def current_status(responses: DataFrame) -> DataFrame:
    """Current status of the first package, or why there is none: ok, unparseable or http_error."""
    current = first_package(F.col("_parsed")).getField("currentStatus")
    code, description = current.getField("code"), current.getField("description")
    has_track = F.coalesce(F.array_contains(F.col("_keys"), "trackResponse"), F.lit(False))
    ok = (
        (F.col("response_status_code") == 200)
        & F.col("_keys").isNotNull() & has_track
        & code.isNotNull() & description.isNotNull()
    )
    state = (
        F.when(F.col("response_status_code") != 200, F.lit("http_error"))
        .when(F.col("response_status_code").isNull(), F.lit("http_error"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("unparseable"))
    )
    return (
        responses.withColumn("_keys", json_keys("response_body"))
        .withColumn("_parsed", parse_response("response_body", CURRENT_STATUS_SCHEMA))
        .withColumn("state", state)
        .select(
            "lookup_id", "tracking_number", "state",
            F.when(F.col("state") == "ok", code).alias("current_code"),
            F.when(F.col("state") == "ok", description).alias("current_description"),
        )
    )


def lookup_error_type(status_code: str = "response_status_code", stored: F.Column | None = None) -> F.Column:
    """Failure class of a look-up by HTTP status; without one, the ``stored`` class or request_exception."""
    c = F.col(status_code)
    return (
        F.when(c.isNull(), F.coalesce(F.lit(None) if stored is None else stored, F.lit("request_exception")))
        .when(c == 429, F.lit("rate_limit"))
        .when(c >= 400, F.lit("http_error"))
        .when(c != 200, F.lit("unexpected_error"))
    )


def classify_lookup_errors(responses: DataFrame) -> DataFrame:
    """Each response with its failure class (NULL for a successful 200)."""
    stored = F.col("error_type") if "error_type" in responses.columns else None
    return responses.withColumn("lookup_error", lookup_error_type(stored=stored))


def latest_attempts(responses: DataFrame) -> DataFrame:
    """The last stored attempt per stripped tracking number (request time, then lookup id).

    The body is an aggregate of its own, which the optimiser drops, with the
    shuffle of all bodies, where a caller doesn't read it.
    """
    keyed = responses.withColumn("lookup_key", strip_ws("tracking_number"))
    order = F.struct("request_timestamp", "lookup_id")
    others = F.struct(*[c for c in keyed.columns if c not in ("lookup_key", "response_body")])
    return (
        keyed.where(F.col("lookup_key").isNotNull())
        .groupBy("lookup_key")
        .agg(F.max_by(others, order).alias("r"), F.max_by("response_body", order).alias("response_body"))
        .select("lookup_key", "r.*", "response_body")
    )


def label_only_numbers(responses: DataFrame) -> DataFrame:
    """The stripped tracking numbers whose last stored attempt shows only the created label (``number``)."""
    answered = F.coalesce((F.col("response_status_code") == 200) & F.col("response_body").isNotNull(), F.lit(False))
    judged = with_label_only(responses).withColumn("is_label_only", answered & F.col("is_label_only"))
    return latest_attempts(judged).where(F.col("is_label_only")).select(F.col("lookup_key").alias("number"))


def route_outcomes(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Give each candidate pair exactly one look-up outcome: label_only, excluded or error.

    The candidate's stripped tracking number finds its last stored attempt. A
    200 reply with a body is classified by the label-only rule; any other reply,
    or none at all, is an error with its class. Bodies are read where they are
    stored, before the last attempt is chosen.
    """
    own_key = strip_ws("tracking_number")
    keys = candidates.select(own_key.alias("wanted_key")).where(F.col("wanted_key").isNotNull()).distinct()
    answered = F.coalesce((F.col("response_status_code") == 200) & F.col("response_body").isNotNull(), F.lit(False))
    replies = (
        responses.join(keys, own_key == F.col("wanted_key"), "left_semi")
        .withColumn("answered", answered)
        .withColumn("stored_error", F.col("error_type") if "error_type" in responses.columns else F.lit(None))
        .withColumn("response_body", F.when(F.col("answered"), F.col("response_body")))
    )
    attempts = latest_attempts(with_label_only(replies)).select(
        "lookup_key", "lookup_id", "response_status_code", "answered", "is_label_only", "reason",
        "stored_error", "processing_time_seconds", "response_body",
    )
    joined = candidates.withColumn("lookup_key", own_key).join(attempts, "lookup_key", "left")
    error_class = (
        F.when(F.col("lookup_id").isNull(), F.lit("not_looked_up"))
        .otherwise(F.coalesce(lookup_error_type(stored=F.col("stored_error")),
                              F.lit("unexpected_error")))
    )
    outcome = (
        F.when(~F.coalesce("answered", F.lit(False)), F.lit(OUTCOME_ERROR))
        .when(F.col("is_label_only"), F.lit(OUTCOME_LABEL_ONLY))
        .otherwise(F.lit(OUTCOME_EXCLUDED))
    )
    return joined.select(
        "tracking_number", "account_number", "lookup_id",
        "response_status_code",
        outcome.alias("outcome"),
        F.when(outcome == OUTCOME_ERROR, error_class).otherwise(F.col("reason")).alias("reason"),
        F.when(outcome == OUTCOME_ERROR, error_class).alias("error_type"),
        "processing_time_seconds",
        "response_body",
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per accepted and per rejected number of each vendor batch reply, with defaults."""
    data = F.col("result.data")
    accepted, rejected = data.getField("accepted"), data.getField("rejected")
    row = "struct<kind: string, number: string, status: string, message: string>"
    acc = F.transform(F.coalesce(accepted, F.array()), lambda a: F.struct(
        F.lit("accepted").alias("kind"), a.getField("number").alias("number"),
        F.coalesce(a.getField("track_info").getField("latest_status").getField("status"),
                   F.lit("Unknown")).alias("status"),
        F.lit(None).cast("string").alias("message")))
    rej = F.transform(F.coalesce(rejected, F.array()), lambda r: F.struct(
        F.lit("rejected").alias("kind"), r.getField("number").alias("number"),
        F.lit(None).cast("string").alias("status"),
        F.coalesce(r.getField("error").getField("message"), F.lit("Unknown error")).alias("message")))
    return (
        batches.select(
            F.col("batch_number"),
            F.coalesce(F.size(accepted), F.lit(0)).cast("int").alias("accepted_in_batch"),
            F.coalesce(F.size(rejected), F.lit(0)).cast("int").alias("rejected_in_batch"),
            F.concat(acc.cast(f"array<{row}>"), rej.cast(f"array<{row}>")).alias("items"),
        )
        .select("batch_number", F.inline("items"), "accepted_in_batch", "rejected_in_batch")
        .select("batch_number", "kind", "number", "status", "message",
                "accepted_in_batch", "rejected_in_batch")
    )
