"""JSON helpers for feed bodies and topic values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Standard JSON only: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_one(text: Column, schema: str) -> Column:
    """A text that is exactly one JSON value of type ``schema``; NULL for anything else.

    The parser stops after the first value, so the text is read as the only element of
    an array: whatever follows the value then breaks the array or adds an element. A text
    that closes the array itself does not also fit into an object.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", STRICT)
    fits = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when((F.size(values) == 1) & fits, F.get(values, F.lit(0)))


def array_elements(body: Column) -> Column:
    """A JSON array body as an array of element JSON texts; NULL unless the body is an array."""
    texts = parse_one(body, "array<string>")
    # Read as text, a string loses its quotes and could pass for an object. Only arrays
    # that may hold such strings are read again with their types.
    objects = F.forall(texts, lambda x: F.coalesce(x.startswith("{"), F.lit(False)))
    plain = objects & ~body.contains('"{') & ~body.contains('"\\u')
    return F.when(plain, texts).otherwise(F.transform(parse_one(body, "array<variant>"), lambda x: F.to_json(x)))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return parse_one(text, "map<string,string>").isNotNull()


def canonical(text: Column) -> Column:
    """Text that holds a JSON object or array, with keys sorted and spacing dropped; other text as it is."""
    return F.when(text.rlike(r"^\s*[\[{]"), F.coalesce(F.to_json(F.try_parse_json(text)), text)).otherwise(text)


def text_field(text: Column, field: str) -> Column:
    """A top-level field of a JSON object as text (case-sensitive name).

    Strings come back unquoted, other JSON values as their JSON text; NULL when
    the field is missing or NULL or the text is not an object.
    """
    return F.from_json(text, f"struct<`{field}`: string>").getField(field)
