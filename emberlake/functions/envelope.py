"""Column expressions that decode and strictly validate JSON event envelopes.

All checks are built-in Spark expressions (variant parsing and lookups, regular
expressions, casts), so they run inside whole-stage code generation with no
Python in the hot path.

An envelope is a JSON object with required ``event_id``, ``event_type`` and
``occurred_at`` keys, optional ``payload`` and ``source`` keys, and any number
of extra keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes a rejected record carries.
MISSING_PAYLOAD = "missing payload"
DECODE_ERROR = "decode_error"
MISSING_FIELDS = "missing_fields"
SCHEMA_ERROR = "schema_error"

# Keys every envelope must hold, in sorted order.
REQUIRED_FIELDS = ("event_id", "event_type", "occurred_at")

# RFC 3339 date-time text: date, 'T', time, optional fraction, then 'Z' or an
# offset; 'T' and 'Z' may be lower case.
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

# A JSON string that holds a plain decimal number, such as "12.50".
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Spark's JSON reader stops after the first complete value and ignores what
# follows.  Each text is parsed as the first element of a two-element array
# whose second element is this marker; text with anything after its value
# breaks the array or changes its shape, and is rejected.
_END_MARKER = "~emberlake-end-of-value-5f0c9e~"

_JSON_WS = " \t\n\r"

# In valid JSON, the next number outside of strings and all that stands before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Text with two opening braces and no bracket: an envelope whose payload holds no
# object or array.
_FLAT_PAYLOAD = r"^[^{\[]*+\{[^{\[]*+\{[^{\[]*+\z"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class EnvelopeContract:
    """What a valid envelope looks like.

    ``numeric_event_id`` also accepts a JSON integer as ``event_id`` (its
    decimal text becomes the id); ``strict_time`` enforces the RFC 3339 form
    and a real calendar date for ``occurred_at``.
    """

    numeric_event_id: bool = False
    strict_time: bool = True


STRICT = EnvelopeContract()


def json_wrapped(text: Column) -> Column:
    """Text parsed inside a marker array; pass the result to ``json_value``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def json_value(wrapped: Column) -> Column:
    """The one RFC 8259 JSON value of text parsed by ``json_wrapped``; SQL NULL
    when the text is not exactly one JSON value.

    Rejects empty text, single quotes, bare NaN, unescaped control characters,
    truncation and trailing text after the value.  Keep the wrapped parse in
    its own column so that it is evaluated once per row.
    """
    whole = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def decode_bytes(raw: Column) -> Column:
    """Record bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_kind(text: Column) -> Column:
    """JSON type of already validated text, read from its first character."""
    first = F.substring(F.ltrim(text, F.lit(_JSON_WS)), 1, 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def variant_type(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def field(v: Column, name: str) -> Column:
    """Top-level field of a JSON object as a variant: SQL NULL when absent,
    a variant null when the key holds JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_number(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return F.coalesce(schema.isin(*_NUMERIC_TYPES) | schema.startswith("DECIMAL"), F.lit(False))


def as_text(v: Column) -> Column:
    """A variant string as text (NULL for other types)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def utc_instant(text: Column) -> Column:
    """UTC instant of RFC 3339 text with its offset applied; NULL when the text
    is not of that form or names no real calendar date or time.

    Spark reads offsets up to 18 hours only, so the local time is read as UTC
    and the offset is subtracted.  Most producers write UTC, which needs neither."""
    offset = F.substring(text, -6, 6)
    local = F.try_to_timestamp(F.concat(F.upper(F.substr(text, F.lit(1), F.length(text) - 6)), F.lit("Z")))
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.when(
        text.rlike(DATETIME_PATTERN),
        F.when(text.endswith("Z") | text.endswith("z"), F.try_to_timestamp(F.upper(text))).otherwise(
            local - F.make_dt_interval(mins=signed)
        ),
    )


def lenient_instant(text: Column) -> Column:
    """Instant of any timestamp text Spark can read, for the lenient contract."""
    return F.try_to_timestamp(F.upper(text))


ENVELOPE_FIELDS = ("event_id", "event_type", "occurred_at", "payload", "source")


def envelope_fields(v: Column) -> dict[str, Column]:
    """The envelope's top-level fields as variants (SQL NULL when absent).
    Stage them as columns so that each is looked up once per record."""
    return {name: field(v, name) for name in ENVELOPE_FIELDS}


def missing_fields(v: Column | dict[str, Column]) -> Column:
    """Sorted, comma-joined names of absent required keys; NULL when none is absent.
    A key that holds JSON null counts as present."""
    fields = v if isinstance(v, dict) else envelope_fields(v)
    absent = F.array_compact(F.array(*[F.when(fields[name].isNull(), F.lit(name)) for name in REQUIRED_FIELDS]))
    return F.when(F.size(absent) > 0, F.array_join(absent, ","))


def event_id_text(v: Column | dict[str, Column], contract: EnvelopeContract = STRICT) -> Column:
    """The envelope's id as text; a JSON integer id becomes its decimal text
    when the contract accepts numeric ids."""
    ev = v["event_id"] if isinstance(v, dict) else field(v, "event_id")
    text = as_text(ev)
    if contract.numeric_event_id:
        text = F.coalesce(text, F.when(is_integer(ev), F.try_variant_get(ev, "$", "string")))
    return text


def envelope_violations(
    v: Column | dict[str, Column], contract: EnvelopeContract = STRICT, instant: Column | None = None
) -> Column:
    """Sorted names of envelope fields that break their rule (empty when valid).

    Meant for objects that hold every required key.  ``event_id`` and
    ``event_type`` must be strings; ``source`` when present a string (JSON null
    breaks it); ``payload`` when present an object; ``occurred_at`` RFC 3339
    text on a real calendar date.  ``v`` is the envelope or its staged fields;
    ``instant`` is the already parsed ``occurred_at`` when staged.
    """
    fields = v if isinstance(v, dict) else envelope_fields(v)
    ev_id = fields["event_id"]
    id_ok = is_string(ev_id)
    if contract.numeric_event_id:
        id_ok = id_ok | is_integer(ev_id)
    if instant is None:
        occurred = as_text(fields["occurred_at"])
        instant = utc_instant(occurred) if contract.strict_time else lenient_instant(occurred)
    source = fields["source"]
    payload = fields["payload"]
    checks = [
        ("event_id", id_ok),
        ("event_type", is_string(fields["event_type"])),
        ("occurred_at", instant.isNotNull()),
        ("payload", payload.isNull() | is_object(payload)),
        ("source", source.isNull() | is_string(source)),
    ]
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def payload_text_map(envelope: Column) -> Column:
    """Payload object of an envelope's valid JSON text as map<string,string>:
    strings unquoted, numbers and booleans as they are spelled in the text,
    nested objects and arrays as JSON text, JSON null as NULL.  NULL when there
    is no payload object.

    A parsed number no longer knows its spelling (``12.50``, ``1e3``), so the
    text is parsed with every number in quotes.  Only nested values need the
    parsed text as it is."""
    quoted = F.regexp_replace(envelope, _NEXT_NUMBER, '$1"$2"')
    values, spelled = (
        F.try_variant_get(field(F.try_parse_json(text), "payload"), "$", "map<string,variant>") for text in (envelope, quoted)
    )
    nested = F.map_zip_with(
        values,
        spelled,
        lambda _k, x, s: F.when(is_string(x) | is_number(x), F.try_variant_get(s, "$", "string"))
        .when(F.is_variant_null(x), F.lit(None).cast("string"))
        .otherwise(F.to_json(x)),
    )
    flat = F.transform_values(spelled, lambda _k, s: F.try_variant_get(s, "$", "string"))
    return F.when(envelope.rlike(_FLAT_PAYLOAD), flat).otherwise(nested)


def payload_amount(payload: Column) -> Column:
    """``payload.amount`` as a double: a JSON number, or a JSON string holding a
    plain decimal number; NULL otherwise."""
    amount = field(payload, "amount")
    text = as_text(amount)
    return (
        F.when(is_number(amount), F.try_variant_get(amount, "$", "double"))
        .when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
    )


def payload_string(payload: Column, name: str) -> Column:
    """A payload key's string value as given; NULL when absent, JSON null or not a string."""
    return as_text(field(payload, name))
