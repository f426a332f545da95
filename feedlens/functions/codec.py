"""JSON message codec and packed entity strings.

Messages are decoded with Spark's VARIANT type: one parse per message, then
typed field access that tells a JSON string from a number, so a field of the
wrong JSON type becomes null without losing the rest of the message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(value: Column | str) -> Column:
    """Parse text as JSON into a VARIANT; broken JSON, or several values one
    after the other, give null."""
    listed = F.try_parse_json(F.concat(F.lit("["), _col(value).cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(value: Column | str, parsed: Column) -> Column:
    """True when ``value`` holds exactly one complete JSON object.

    ``parsed`` is ``parse_json(value)``.  The closing-brace test rejects text
    that carries anything after the object.
    """
    v = _col(value).cast("string")
    return (
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT<")
        & v.rlike(r"\}\s*$")
    ).eqNullSafe(F.lit(True))


def json_type(parsed: Column, name: str) -> Column:
    """The JSON type of a top-level field, e.g. ``STRING`` or ``BIGINT``."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))


def json_string(parsed: Column, name: str) -> Column:
    """A top-level field that is a JSON string, else null."""
    return F.when(json_type(parsed, name) == "STRING", F.try_variant_get(parsed, f"$.{name}", "string"))


def json_integer(parsed: Column, name: str, sql_type: str = "bigint") -> Column:
    """A top-level JSON integer that fits ``sql_type``, else null."""
    return F.when(json_type(parsed, name).isin(*_INTEGER_TYPES), F.try_variant_get(parsed, f"$.{name}", sql_type))


def json_string_or_number(value: Column | str, parsed: Column, name: str) -> Column:
    """A JSON string as is, or a JSON number with the digits that it has in ``value``; else null."""
    t = json_type(parsed, name)
    # A VARIANT rounds numbers of more than 38 digits and drops trailing zeros.
    written = F.from_json(_col(value).cast("string"), f"`{name}` string")[name]
    return (F.when((t == "STRING") | t.isin(*_INTEGER_TYPES), F.try_variant_get(parsed, f"$.{name}", "string"))
             .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), written))


def encode_message(*cols: Column | str) -> Column:
    """One JSON object per row, null fields written as ``null``."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def pack_entity(text: Column | str, label: Column | str) -> Column:
    """Render a mention as ``text::LABEL`` for interchange."""
    return F.concat_ws("::", _col(text), _col(label))


def unpack_entity(packed: Column | str) -> Column:
    """Split ``text::LABEL`` at every ``::``; a struct when there are exactly
    two parts, else null."""
    parts = F.split(_col(packed), "::", -1)
    return F.when(
        F.size(parts) == 2,
        F.struct(parts.getItem(0).alias("entity_text"), parts.getItem(1).alias("entity_label")),
    )


def decode_message(value: Column | str, schema) -> Column:
    """Bytes or text to a struct with Spark's permissive JSON reading: broken
    JSON gives a struct of nulls, and a field that does not fit its type is
    null while the others are kept.  Select ``"data.*"`` to flatten."""
    return F.from_json(_col(value).cast("string"), schema)


def pack_entities(mentions: Column | str) -> Column:
    """An array of ``struct(entity_text, entity_label)`` as ``text::LABEL`` strings."""
    return F.transform(_col(mentions), lambda m: F.concat_ws("::", m["entity_text"], m["entity_label"]))


def unpack_entities(packed: Column | str) -> Column:
    """An array of ``text::LABEL`` strings back to mention structs, dropping
    strings that do not split into exactly two parts."""
    return F.filter(F.transform(_col(packed), lambda s: unpack_entity(s)), lambda m: m.isNotNull())
