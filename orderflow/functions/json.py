"""JSON and base64 payload helpers built on Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` into a VARIANT; fields are then read by
name with ``variant_get`` / ``try_variant_get``, which keeps JSON types visible (a number is
not silently turned into text, and an absent key differs from a JSON null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import _col

# Padded standard base64: groups of four alphabet characters, the last group optionally
# ending in '=' or '=='. No white space, no URL-safe alphabet.
PADDED_BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_base64_text(c: Column | str) -> Column:
    """Decode padded standard base64 into UTF-8 text; NULL when either step fails."""
    s = _col(c)
    raw = F.when(s.rlike(PADDED_BASE64_PATTERN), F.try_to_binary(s, F.lit("base64")))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_json(text: Column | str) -> Column:
    """The VARIANT of a text that is one JSON value; NULL for any other text.

    The parser ignores what follows a value. Read as an array's first item, with a mark as its
    second, a value with anything behind it is refused.
    """
    mark = "end of the text"
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{mark}"]')))
    return F.when(F.try_variant_get(whole, "$[1]", "string") == mark, F.try_variant_get(whole, "$[0]", "variant"))


def field(v: Column | str, key: str) -> Column:
    """The VARIANT value under a top-level key; SQL NULL when the key is absent."""
    return F.try_variant_get(_col(v), f"$['{key}']", "variant")


def json_kind(v: Column | str) -> Column:
    """JSON type of a VARIANT value: object, array, string, number, boolean or null.

    SQL NULL (for example an absent key) gives NULL.
    """
    t = F.schema_of_variant(_col(v))
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.isNotNull(), F.lit("number"))
    )


def is_json_object(text: Column | str, v: Column | str) -> Column:
    """True when ``text`` parsed (``v`` is its VARIANT) and is a JSON object.

    Valid JSON is an object exactly when its first non-white-space character is '{', which
    is far cheaper than computing the schema of the whole payload."""
    return _col(v).isNotNull() & _col(text).rlike(r"^[ \t\n\r]*\{")


def as_text(v: Column | str) -> Column:
    """A VARIANT value as text: strings unchanged, other values as their JSON text."""
    return F.try_variant_get(_col(v), "$", "string")


def with_number_texts(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """After ``extract_fields``: the text of fields that are numbers, exactly as the payload writes them.

    A VARIANT keeps a number's value alone. An unescaped key with a colon stands in front of a number
    only where it is a key, here or in a nested object, so the last number of equal value is taken.
    """

    def written(k: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{k}"[ \t\n\r]*+:[ \t\n\r]*+(-?[0-9][0-9.eE+-]*+)'), F.lit(1))
        value = F.try_variant_get(F.col(f"_f_{k}"), "$", "double")
        return F.try_element_at(F.filter(found, lambda number: number.try_cast("double") == value), F.lit(-1))

    return df.withColumns(
        {f"_t_{k}": F.when(F.col(f"_k_{k}") == "number", F.coalesce(written(k), f"_t_{k}")).otherwise(F.col(f"_t_{k}")) for k in keys}
    )


def extract_fields(df: DataFrame, variant: str, keys: list[str]) -> DataFrame:
    """Add, for each top-level key, the field (``_f_<key>``), then its JSON kind
    (``_k_<key>``) and text (``_t_<key>``), each computed once in its own projection so
    that later expressions reuse columns instead of re-reading the VARIANT."""
    v = F.col(variant)
    df = df.select("*", *[field(v, k).alias(f"_f_{k}") for k in keys])
    return df.select(
        "*",
        *[json_kind(f"_f_{k}").alias(f"_k_{k}") for k in keys],
        *[as_text(f"_f_{k}").alias(f"_t_{k}") for k in keys],
    )
