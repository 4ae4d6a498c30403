"""Typed decoding of JSON object text into declared fields, with a reason for each rejection.

A text is parsed once into a VARIANT, which keeps the JSON type of every value, so a quoted
number, a decimal, a boolean, an explicit null and an absent field can all be told apart
without a Python UDF. Two rule sets exist, matching the two ways records arrive:

* landed files: every declared field must be present (an explicit null passes, except for
  the event time); fields that are not declared are ignored;
* broker messages: a declared field may be absent (it reads as null, except for the event
  time); any field that is not declared rejects the message.

An integer field holds a JSON integer, or a string of decimal digits, within 64 bits. A string
field holds a JSON string or null. The event time is a string holding a real time
``yyyy-MM-dd HH:mm:ss`` with an optional fraction of one to three digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.time import EVENT_TIME_SHAPE, try_event_time_to_instant
from plantflow.schemas import RecordLayout

_INTEGER_TEXT = r"^-?[0-9]+\z"
_BLANK = r"^\s*$"
# Valid JSON text whose first non-blank character is an opening brace is an object.
_OBJECT_START = r"^\s*\{"

REJECT_NOT_UTF8 = "payload is not valid UTF-8"
REJECT_MALFORMED = "not valid JSON"
REJECT_NOT_OBJECT = "JSON value is not an object"


def is_blank(text: str | Column) -> Column:
    """True for empty or white-space-only text."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(_BLANK)


def _one_value(text: Column) -> Column:
    """True if ``text`` is a single JSON value. The parsers stop at the end of the first one, so
    the text is put into a list: alone it must be the only element, and before another the
    first of two."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def _kind_of(value: Column) -> Column:
    """JSON type name of a VARIANT value (``BIGINT``, ``STRING``, ``VOID`` for JSON null,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``); SQL null when absent."""
    return F.schema_of_variant(value)


def decode_json(
    df: DataFrame,
    text_col: str,
    layout: RecordLayout,
    require_all_fields: bool,
    reject_unknown_fields: bool,
    keep: list[str],
    pre_reason: Column | None = None,
) -> DataFrame:
    """Decode JSON object text in ``text_col`` into the declared fields of ``layout``.

    Returns ``keep`` columns, one column per declared field (``int`` as BIGINT, ``string`` and
    ``time`` as STRING), ``rowtime`` (TIMESTAMP) and ``reason``: null for an accepted text,
    otherwise the first rule it breaks. ``pre_reason`` (a column of ``df``) is a rejection found
    before decoding, such as bytes that are not UTF-8; it takes precedence.

    The work is staged in separate projections (parse once; then each field's JSON type and
    value; then the decision), so that the parsed document is not re-parsed in every branch of
    the decision.
    """
    text = F.col(text_col)
    staged = [
        *keep,
        F.try_parse_json(text).alias("_doc"),
        _one_value(text).alias("_single"),
        text.rlike(_OBJECT_START).alias("_object"),
        (pre_reason if pre_reason is not None else F.lit(None).cast("string")).alias("_pre"),
    ]
    if reject_unknown_fields:
        declared = F.array(*[F.lit(n) for n in layout.names])
        staged.append(F.array_except(F.json_object_keys(text), declared).alias("_unknown"))
    parsed = df.select(*staged)

    base = [*keep, "_object", "_pre"]
    if reject_unknown_fields:
        base.append("_unknown")
    values = parsed.select(
        *base,
        (F.col("_doc").isNull() | ~F.col("_single")).alias("_malformed"),
        *[F.variant_get(F.col("_doc"), f"$.{name}", "variant").alias(f"_v_{name}") for name in layout.names],
    )

    typed = [*base, "_malformed"]
    for name, kind in layout.fields:
        value = F.col(f"_v_{name}")
        typed.append(_kind_of(value).alias(f"_t_{name}"))
        typed.append(value.isNull().alias(f"_absent_{name}"))
        typed.append(F.is_variant_null(value).alias(f"_null_{name}"))
        text_value = F.try_variant_get(value, "$", "string")
        if kind == "int":
            typed.append(text_value.alias(f"_s_{name}"))
            typed.append(F.try_variant_get(value, "$", "bigint").alias(name))
        else:
            typed.append(text_value.alias(name))
    fields = values.select(*typed)

    time_name = next(n for n, k in layout.fields if k == "time")
    shaped = (F.col(f"_t_{time_name}") == "STRING") & F.col(time_name).rlike(EVENT_TIME_SHAPE)
    fields = fields.withColumn("rowtime", F.when(shaped, try_event_time_to_instant(F.col(time_name))))

    checks: list[tuple[Column, Column]] = [
        (F.col("_pre").isNotNull(), F.col("_pre")),
        (F.col("_malformed"), F.lit(REJECT_MALFORMED)),
        (~F.col("_object"), F.lit(REJECT_NOT_OBJECT)),
    ]
    if reject_unknown_fields:
        checks.append(
            (
                F.size("_unknown") > 0,
                F.concat(F.lit("unknown field "), F.element_at("_unknown", 1)),
            )
        )
    for name, kind in layout.fields:
        kind_name = F.col(f"_t_{name}")
        absent = F.col(f"_absent_{name}")
        json_null = F.col(f"_null_{name}")
        if require_all_fields or kind == "time":
            checks.append((absent, F.lit(f"missing field {name}")))
        if kind == "int":
            digits = (kind_name == "STRING") & F.col(f"_s_{name}").rlike(_INTEGER_TEXT)
            ok = absent | json_null | (((kind_name == "BIGINT") | digits) & F.col(name).isNotNull())
            checks.append((~ok, F.lit(f"field {name} is not a 64-bit integer")))
        elif kind == "string":
            ok = absent | json_null | (kind_name == "STRING")
            checks.append((~ok, F.lit(f"field {name} is not a string")))
        else:
            checks.append((json_null, F.lit(f"field {name} is null")))
            bad_time = ~absent & ~json_null & F.col("rowtime").isNull()
            checks.append((bad_time, F.lit(f"field {name} is not a valid time")))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, why).otherwise(reason)
    decided = fields.select(*keep, *layout.names, "rowtime", reason.alias("reason"))
    return _settle(decided)


def _settle(df: DataFrame) -> DataFrame:
    """Keep filters on ``df``'s columns above the projection that computes them.

    Callers split decoded rows by ``reason``. Spark pushes such a filter below projections by
    copying the column's defining expression into it, which would decode every text a second
    time inside the filter. A generator is not a projection, so the filter stays above it and
    reads the computed column; one-element arrays keep one output row per input row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
