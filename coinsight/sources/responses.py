"""Validation of landed responses and choice of the effective page per batch.

A response is accepted when its status is 200 and its body is one JSON object
whose root field (``Data`` for catalog pages, ``RAW`` for quote batches) is an
object without a repeated key.  Everything else is rejected with the first
reason that applies: ``status``, ``malformed``, ``missing_root`` or
``duplicate_key``.  Fields inside entries never reject a response.

Retries and replays land several responses for one ``(run_ts, batch_id)``; the
effective one is the accepted response with the latest ``landed_at``, then the
highest ``response_id``.  The choice is made on a narrow projection (ids and
times only).  Few winners are broadcast to the bodies, and only their bodies are parsed;
with many, bodies are parsed where they are read and the parsed fields join the winners.
So the text of a response is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_ROOT = "Data"
QUOTE_ROOT = "RAW"

REASONS = ["status", "malformed", "missing_root", "duplicate_key"]

# Up to so many responses, the chosen ones (about 60 bytes each) are broadcast.
BROADCAST_RESPONSES = 200_000

META_COLUMNS = ["response_id", "run_ts", "batch_id", "status_code", "landed_at"]


def root_text(root_field: str) -> Column:
    """JSON text of the body's root field, null when absent or the body is malformed."""
    return F.get_json_object(F.col("body"), f"$.{root_field}")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_document(body: Column) -> Column:
    """Whether a text is exactly one valid JSON document.

    The parser ignores text behind a complete document, so the body is parsed as the
    only element of an array and as the only value of an object: no text closes both early.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(listed) == 1) & (F.size(named) == 1), F.lit(False))


def reject_reason(root_field: str) -> Column:
    """The first validation rule a response breaks, or null when it is accepted."""
    body = F.col("body")
    root_keys = F.json_object_keys(body)
    data_keys = F.json_object_keys(root_text(root_field))
    return (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(~one_document(body), F.lit("malformed"))
        .when(root_keys.isNull() | data_keys.isNull(), F.lit("missing_root"))
        .when(F.size(data_keys) != F.size(F.array_distinct(data_keys)), F.lit("duplicate_key"))
    )


def validate(responses: DataFrame, root_field: str) -> DataFrame:
    """Judge every response once: metadata, ``reason`` and the root's JSON text.

    ``root_json`` is kept only for accepted responses.  Jobs that need the
    rejects, the effective pages and the parsed entries can materialise this
    table once and pass it to every step instead of the raw responses; a table
    that is already validated is returned unchanged.
    """
    if "root_json" in responses.columns:
        return responses
    judged = responses.select(
        *META_COLUMNS, "body", reject_reason(root_field).alias("reason"), entry_count(root_field).alias("_n")
    )
    return judged.select(
        *META_COLUMNS,
        "reason",
        F.when(F.col("reason").isNull(), F.col("_n")).alias("n_entries"),
        F.when(F.col("reason").isNull(), root_text(root_field)).alias("root_json"),
    )


def entry_count(root_field: str) -> Column:
    """Number of keys in the root object (the page's entries); null if it is not one."""
    return F.size(F.json_object_keys(root_text(root_field))).cast("bigint")


def classify(responses: DataFrame, root_field: str) -> DataFrame:
    """Response metadata, ``reason`` (null when accepted) and ``n_entries``; no bodies."""
    if "reason" in responses.columns:
        return responses.select(*META_COLUMNS, "reason", "n_entries")
    return responses.select(
        *META_COLUMNS, reject_reason(root_field).alias("reason"), entry_count(root_field).alias("n_entries")
    )


def rejected(responses: DataFrame, root_field: str, endpoint: str) -> DataFrame:
    """Every rejected response with its reason."""
    return (
        classify(responses, root_field)
        .where(F.col("reason").isNotNull())
        .select(
            F.lit(endpoint).alias("endpoint"),
            "response_id",
            "run_ts",
            "batch_id",
            "status_code",
            "reason",
        )
    )


def effective_meta(responses: DataFrame, root_field: str) -> DataFrame:
    """One accepted response per (run_ts, batch_id): latest landed, then highest id.

    Returns the narrow metadata of the winners plus ``n_entries`` and
    ``run_date``.  The row_number
    filter plans as a per-task top-1 before the shuffle, so each task ships at
    most one row per batch.
    """
    accepted = classify(responses, root_field).where(F.col("reason").isNull())
    latest = Window.partitionBy("run_ts", "batch_id").orderBy(
        F.col("landed_at").desc(), F.col("response_id").desc()
    )
    return (
        accepted.withColumn("_pick", F.row_number().over(latest))
        .where(F.col("_pick") == 1)
        .select(*META_COLUMNS, "n_entries", F.to_date("run_ts").alias("run_date"))
    )


def with_root(responses: DataFrame, chosen: DataFrame, root_field: str, value_type: T.DataType) -> DataFrame:
    """Add the parsed root object of chosen responses as ``root``, a map of ``value_type``.

    ``chosen`` is a narrow row per response with ``response_id`` and ``n_entries``.
    """
    if "root_json" in responses.columns:
        bodies = responses.where(F.col("reason").isNull()).select("response_id", "root_json")
    else:
        bodies = responses.select("response_id", root_text(root_field).alias("root_json"))
    if responses.select("response_id").count() <= BROADCAST_RESPONSES:
        joined = bodies.join(F.broadcast(chosen), "response_id")
        return joined.select(*chosen.columns, parse_root(value_type, F.col("n_entries")).alias("root"))
    return chosen.join(bodies.select("response_id", parse_root(value_type).alias("root")), "response_id")


def latest_run_per(pages: DataFrame, period: Column) -> DataFrame:
    """For each period, the pages of its latest run_ts among the given effective pages.

    ``pages`` is the output of :func:`effective_meta` (one narrow row per page);
    the latest run of each period is a window maximum over those rows, so the
    page table is computed once and never joined with itself.
    """
    latest = F.max("run_ts").over(Window.partitionBy(period))
    return pages.withColumn("_latest", latest).where(F.col("run_ts") == F.col("_latest")).drop("_latest")


def _per_entry(text: Column, value_type: T.DataType) -> Column:
    """Parse a JSON object entry by entry: a malformed entry becomes null alone."""
    raw = F.from_json(text, T.MapType(T.StringType(), T.StringType()), STRICT)
    if isinstance(value_type, T.MapType):
        return F.transform_values(raw, lambda _k, v: _per_entry(v, value_type.valueType))
    return F.transform_values(raw, lambda _k, v: F.from_json(v, value_type, STRICT))


def parse_root(value_type: T.DataType, expected_entries: Column | None = None) -> Column:
    """The root object (``root_json``) as a map of ``value_type``, in document order.

    The whole object is parsed in one pass.  A single entry that does not fit
    the declared type (a number or null where an object belongs) makes that
    parse return null for the whole page, so when the map's size differs from
    the number of keys counted at validation, the page is parsed entry by entry
    instead and only the odd entries come out empty.
    """
    map_type = T.MapType(T.StringType(), value_type)
    whole = F.from_json(F.col("root_json"), map_type, STRICT)
    expected = expected_entries if expected_entries is not None else F.size(F.json_object_keys(F.col("root_json")))
    return F.when(F.size(whole) == expected, whole).otherwise(_per_entry(F.col("root_json"), value_type))
