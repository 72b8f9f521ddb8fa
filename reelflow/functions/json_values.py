"""Strict typing of JSON text, built on Spark's VARIANT type.

``try_parse_json`` gives null for text that is not JSON. Its parser stops
after the first value, so the text is also parsed as the first element of an
array whose second is a checksum of the text: only when exactly one value
stands before it is the checksum in second place. Fields are then read by exact key name with the JSON type
checked, so a quoted "1" is not an integer and 4.0 is not an integer either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -2147483648, 2147483647

_NUMBER_TOKEN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_STRING_TOKEN = r'^"([^"\\]|\\.)*"$'


_JSON_BLANKS = " \t\r\n"


def text_kind(text: Column) -> Column:
    """Shape of the text by its first and last characters: 'object', 'array' or 'scalar'.

    Only meaningful for text that parses; it lets a parsed value be checked
    to span the whole text without rendering its schema.
    """
    trimmed = F.trim(text, F.lit(_JSON_BLANKS))
    first, last = F.substring(trimmed, 1, 1), F.substring(trimmed, -1, 1)
    scalar = (trimmed.rlike(_NUMBER_TOKEN) | trimmed.rlike(_STRING_TOKEN)
              | trimmed.isin("true", "false", "null"))
    return (F.when((first == "{") & (last == "}"), F.lit("object"))
            .when((first == "[") & (last == "]"), F.lit("array"))
            .when(~first.isin("{", "[") & scalar, F.lit("scalar")))


def accepting_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, after setting its session to parse objects that repeat a key, of which the last value counts.

    Spark reads this setting when a query runs, so it stays on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or null when it is not exactly one JSON value."""
    mark = F.md5(text.cast("binary"))
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$[1]", "string") == mark
    return F.when(text_kind(text).isNotNull() & alone, F.try_parse_json(text))


def kind_of(v: Column, text: Column | None = None) -> Column:
    """'object', 'array', 'scalar' or null (not JSON) for a parsed VARIANT.

    With the source ``text`` the shape is read from its brackets, which is
    much cheaper than rendering the variant's schema.
    """
    if text is not None:
        return F.when(v.isNotNull(), text_kind(text))
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("scalar")))


def is_object(v: Column) -> Column:
    """True for a VARIANT holding a JSON object (cheap: no schema rendering)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull() & ~F.is_variant_null(v)


def utf8_text(value: Column) -> Column:
    """Binary value decoded as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def field(v: Column, key: str) -> Column:
    """The VARIANT held under ``key`` (exact, case-sensitive), or null."""
    path = "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(v, path, "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def int32_field(v: Column, key: str) -> Column:
    """A JSON integer within the 32-bit range, else null."""
    f = field(v, key)
    return F.when(_type(f) == "BIGINT", F.try_variant_get(f, "$", "int"))


def int64_field(v: Column, key: str) -> Column:
    """A JSON integer within the 64-bit range, else null."""
    f = field(v, key)
    return F.when(_type(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def number_field(v: Column, key: str) -> Column:
    """Any JSON number as a double (an integer 4 gives 4.0), else null."""
    f = field(v, key)
    t = _type(f)
    return F.when((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"),
                  F.try_variant_get(f, "$", "double"))


def string_field(v: Column, key: str) -> Column:
    """A JSON string with escapes resolved, else null."""
    f = field(v, key)
    return F.when(_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def event_fields(v: Column) -> list[Column]:
    """The five typed rating-event fields of an object VARIANT."""
    return [
        int32_field(v, "userId").alias("userId"),
        int32_field(v, "movieId").alias("movieId"),
        number_field(v, "rating").alias("rating"),
        int64_field(v, "timestamp").alias("timestamp"),
        string_field(v, "title").alias("title"),
    ]
