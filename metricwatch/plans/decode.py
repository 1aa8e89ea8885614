"""Decode JSON metric messages into samples."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.json_values import (
    is_blank,
    is_single_json_value,
    starts_with_json_object,
)
from metricwatch.operators.columns import with_column_computed_once
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.schemas import SAMPLE_FIELDS, SENTINEL, Sample

_TEXT_FIELDS = ", ".join(f"{name} STRING" for name in (*SAMPLE_FIELDS, "_corrupt"))
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def decode_samples(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding the five sample fields as strings and a ``defect`` column.

    A payload is well formed if it is a strict JSON object in which every sample field is a string, a
    number or null, in which case ``defect`` is null. Otherwise the fields are null and ``defect`` is the first
    of ``empty``, ``not_json``, ``not_object``, ``missing_field`` and ``bad_field_type`` that applies.
    Trailing text after the object is ignored.

    ``from_json`` handles nearly every message. However, it cannot distinguish a missing field from a null or
    an object from its JSON string, and it reformats decimals. Only the messages where that might matter are
    parsed a second time, as a variant.
    """
    payload = F.col("payload")
    needs_reparse = reduce(
        or_, map(_is_ambiguous, SAMPLE_FIELDS), F.col("_text._corrupt").isNotNull()
    )
    parsed = (
        repartition_if_small(messages)
        .withColumn("_text", F.from_json(payload, _TEXT_FIELDS, _STRICT_JSON))
        .withColumn("_in_doubt", needs_reparse)
        .withColumn("_variant", F.when(F.col("_in_doubt"), F.try_parse_json(payload)))
        .withColumn(
            "defect",
            F.when(F.col("_in_doubt"), _classify_defect(payload, F.col("_variant"))),
        )
        .withColumns(
            {
                f"_exact_{name}": F.variant_get("_variant", f"$.{name}", "string")
                for name in SAMPLE_FIELDS
            }
        )
    )
    fields = F.when(
        F.col("defect").isNull(),
        F.struct(*[_extract_field_text(name).alias(name) for name in SAMPLE_FIELDS]),
    )
    decoded = with_column_computed_once(
        parsed, "_decoded", F.struct(fields.alias("fields"), "defect")
    )
    return decoded.select(*messages.columns, "_decoded.fields.*", "_decoded.defect")


def well_formed_samples(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the malformed ones."""
    return (
        decode_samples(messages)
        .filter(F.col("defect").isNull())
        .drop("payload", "defect")
    )


def replace_malformed(messages: DataFrame, sentinel: Sample = SENTINEL) -> DataFrame:
    """Decode all messages, replacing malformed ones with the ``sentinel`` sample.

    The sentinel has its own series key, so a malformed message does not interrupt a host's consecutive breaches.
    """
    is_malformed = F.col("defect").isNotNull()
    fields = {
        name: F.when(is_malformed, value).otherwise(F.col(name))
        for name, value in zip(SAMPLE_FIELDS, sentinel)
    }
    return decode_samples(messages).withColumns(fields).drop("payload", "defect")


def _is_ambiguous(name: str) -> Column:
    """Return whether the parsed string could come from a missing field, an object, an array, a boolean or a decimal."""
    text = F.col(f"_text.{name}")
    # Digits and the minus sign sort before the colon; letters sort after it.
    is_decimal = (text < ":") & text.contains(".")
    return (
        text.isNull()
        | text.startswith("{")
        | text.startswith("[")
        | text.isin("true", "false")
        | is_decimal
    )


def _classify_defect(payload: Column, variant: Column) -> Column:
    types = F.concat(
        *[
            F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant"))
            for name in SAMPLE_FIELDS
        ]
    )
    return (
        F.when(is_blank(payload), "empty")
        .when(
            ~starts_with_json_object(payload),
            F.when(is_single_json_value(payload), "not_object").otherwise("not_json"),
        )
        .when(variant.isNull(), "not_json")
        .when(types.isNull(), "missing_field")
        .when(types.rlike("OBJECT|ARRAY|BOOLEAN"), "bad_field_type")
    )


def _extract_field_text(name: str) -> Column:
    """Return a field's value as a string.

    Decimals are read from the variant to preserve precision, unless it dropped the decimal point (85.0 to 85).
    """
    text = F.col(f"_text.{name}")
    variant_text = F.col(f"_exact_{name}")
    return F.when(
        variant_text.contains(".") & text.contains("."), variant_text
    ).otherwise(text)
