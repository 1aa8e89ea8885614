"""JSON type detection and validation checks that ``from_json`` does not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the leading type name returned by ``schema_of_variant`` to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or SQL null if the value is missing."""
    type_map = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.try_element_at(type_map, type_name)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")


def starts_with_json_object(text: Column) -> Column:
    """Check whether the text starts with an opening brace, ignoring leading JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def has_trailing_text(text: Column) -> Column:
    """Check for text after a JSON value, as ``is_single_json_value`` does but with cheaper, more lenient parsers."""
    return (
        F.json_array_length(_wrap_in_array(text)).isNull()
        | F.json_object_keys(_wrap_in_object(text)).isNull()
    )


def is_single_json_value(text: Column) -> Column:
    """Check whether the entire text is a single, strictly valid JSON value.

    Spark stops parsing after the first value, so it reads ``404 not found`` as a number. Only a
    value with no trailing text parses both when wrapped in an array and when wrapped in an object.
    """
    return (
        F.try_parse_json(_wrap_in_array(text)).isNotNull()
        & F.try_parse_json(_wrap_in_object(text)).isNotNull()
    )


def _wrap_in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _wrap_in_object(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit("}"))
