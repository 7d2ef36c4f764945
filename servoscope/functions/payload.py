"""Column expressions that turn raw reading payloads into typed fields.

Everything here is a built-in Spark expression, so decoding and parsing run
inside whole-stage code generation on the executors; no row leaves the JVM.

A payload is valid when it is non-empty, strict UTF-8, and holds exactly one
JSON object. Spark's JSON parser stops after the first value and ignores
what follows, so the payload is parsed inside a two-element array whose
second element is a fixed marker string: the array only parses, with the
marker in place and nothing after it, when the payload is exactly one JSON
value. (A payload can defeat this only by containing the marker itself.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import WIRE_FIELDS

# Marker appended after a payload to prove it holds exactly one JSON value.
END_MARKER = "\u0000end-of-payload"
_END_MARKER_JSON = '"\\u0000end-of-payload"'

# Textual forms accepted for the fields (see parse_fields).
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[+-][0-9]{2}:[0-9]{2}\z"


def is_empty(value: Column) -> Column:
    """Null or zero-byte payload."""
    return value.isNull() | (F.octet_length(value) == 0)


def utf8_text(value: Column) -> Column:
    """The payload as text when it is strict UTF-8, else null."""
    return F.try_validate_utf8(value.cast("string"))


def json_envelope(text: Column) -> Column:
    """Parse ``[text, marker]``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARKER_JSON + "]")))


def holds_one_json_value(envelope: Column) -> Column:
    """True when the envelope parsed with the marker as its second and last element."""
    return (
        envelope.isNotNull()
        & (F.try_variant_get(envelope, "$[1]", "string") == F.lit(END_MARKER))
        & F.try_variant_get(envelope, "$[2]", "variant").isNull()
    )


def json_document(envelope: Column) -> Column:
    """The payload's own JSON value, out of the envelope."""
    return F.try_variant_get(envelope, "$[0]", "variant")


def json_kind(v: Column) -> Column:
    """Type name of a JSON value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID."""
    return F.schema_of_variant(v)


def starts_as_object(text: Column) -> Column:
    """For text that holds exactly one JSON value: is that value an object?

    Cheaper than asking the parsed document for its type, which would spell
    out the whole object's schema.
    """
    return text.rlike(r"^[ \t\n\r]*\{")


def field(doc: Column, name: str, base: str = "$") -> Column:
    """A top-level field as a variant; null when absent (case-sensitive).

    ``base`` locates the document inside ``doc``: ``$`` for a document, or
    ``$[0]`` to read straight from an envelope without copying the document out.
    """
    return F.try_variant_get(doc, f"{base}.{name}", "variant")


def field_text(v: Column) -> Column:
    """A scalar JSON value as text (numbers keep their digits)."""
    return F.try_variant_get(v, "$", "string")


def absent(kind: Column) -> Column:
    """True for the kind of a missing key or JSON null."""
    return kind.isNull() | (kind == F.lit("VOID"))


def field_parts(doc: Column, base: str = "$") -> list[Column]:
    """JSON kind and text of each reading field, as columns ``_<field>_kind`` / ``_<field>_text``.

    Computing these once as their own columns keeps the per-field checks in
    ``typed_fields`` small and lets every check reuse one extraction.
    """
    parts = []
    for wire, column in WIRE_FIELDS.items():
        v = field(doc, wire, base)
        parts.append(json_kind(v).alias(f"_{column}_kind"))
        parts.append(field_text(v).alias(f"_{column}_text"))
    return parts


def typed_fields() -> dict[str, Column]:
    """The typed value of each reading field, from ``field_parts``; null if its form is not accepted.

    A field that is there (not :func:`absent`) but has no typed value makes the
    record invalid. Test that on the finished columns: a condition that holds
    these expressions again would type every field twice. Accepted forms:

    - ``id``: a JSON string.
    - ``iterruptionCount``: a JSON integer, or a string holding one, within 32-bit range.
    - ``averageAngleSpeed`` / ``averageAngleMomentum``: a JSON number, or a string
      holding a number, ``NaN``, ``Infinity`` or ``-Infinity``.
    - ``timestamp``: a string ``yyyy-MM-dd HH:mm:ss[.fraction]+hh:mm``, read as that
      instant.
    """

    def parts(column: str) -> tuple[Column, Column]:
        return F.col(f"_{column}_kind"), F.col(f"_{column}_text")

    out: dict[str, Column] = {}

    kind, text = parts("id")
    out["id"] = F.when(kind == "STRING", text)

    kind, text = parts("iterruption_count")
    form = (kind == "BIGINT") | ((kind == "STRING") & text.rlike(INTEGER_TEXT))
    out["iterruption_count"] = F.when(form, text.try_cast("int"))

    for column in ("average_angle_speed", "average_angle_momentum"):
        kind, text = parts(column)
        numeric = kind.isin("BIGINT", "DOUBLE") | F.startswith(kind, F.lit("DECIMAL"))
        form = numeric | ((kind == "STRING") & text.rlike(NUMBER_TEXT))
        out[column] = F.when(form, text.try_cast("double"))

    kind, text = parts("timestamp")
    out["timestamp"] = F.when((kind == "STRING") & text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))
    return out


def utf8_or_replaced(value: Column) -> Column:
    """Binary decoded as UTF-8, invalid sequences replaced; null stays null."""
    return F.make_valid_utf8(value.cast("string"))
