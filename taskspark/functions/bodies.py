"""Request bodies as column expressions: JSON values and URL-encoded forms.

A form becomes a list of ``(name, value, listed)`` fields.  ``listed`` marks names
that end in ``[]``; a name that is repeated makes a list as well.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import col

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def media_type(content_type) -> Column:
    """The type without its parameters, in lower case."""
    return F.lower(F.trim(F.substring_index(col(content_type), ";", 1)))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value, as JavaScript does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_value(body) -> Column:
    """The body as a variant, NULL unless it is one whole JSON value.

    The JSON parser ignores whatever follows the first value.  So the body is parsed
    as the first element of a list whose second is a hash of the body: only if the
    body is one whole value does the hash come second.
    """
    mark = F.sha2(col(body), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), col(body), F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def kind(v) -> Column:
    return F.schema_of_variant(v)


def is_object(v) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_list(v) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def json_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_text(v: Column, name: str) -> Column:
    """A field's value if it is a string, else NULL."""
    f = json_field(v, name)
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def digits_id(text) -> Column:
    """An id written in decimal digits, else NULL."""
    return F.when(col(text).rlike(r"^[0-9]+\z"), col(text).try_cast("bigint"))


def _element_id(e: Column) -> Column:
    """A whole number, or a string of decimal digits, as a BIGINT; anything else NULL."""
    k = kind(e)
    dec = F.try_variant_get(e, "$", "decimal(38,6)")
    return (F.when(k.isin(*_INTEGER_TYPES), F.try_variant_get(e, "$", "bigint"))
            .when(k == "STRING", digits_id(F.try_variant_get(e, "$", "string")))
            .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), F.when(dec == F.floor(dec), dec.try_cast("bigint"))))


def json_ids(v: Column) -> Column:
    """The ids of a JSON list, NULL if ``v`` is no list."""
    return F.transform(F.when(is_list(v), F.try_variant_get(v, "$", "array<variant>")), _element_id)


def _decoded(text: Column) -> Column:
    """Percent signs and plus signs decoded; text with a broken percent sign keeps it."""
    return F.coalesce(F.try_url_decode(text), F.translate(text, "+", " "))


def form_fields(body) -> Column:
    """``(name, value, listed)`` of each field of a URL-encoded form, in order."""
    def field(part: Column) -> Column:
        name = _decoded(F.substring_index(part, "=", 1))
        value = F.when(F.contains(part, F.lit("=")), _decoded(F.substring(part, F.locate("=", part) + 1, F.length(part)))).otherwise(F.lit(""))
        return F.struct(F.regexp_replace(name, r"\[\]\z", "").alias("name"), value.alias("value"), name.endswith("[]").alias("listed"))
    return F.transform(F.filter(F.split(col(body), "&"), lambda part: part != ""), field)


def _values(fields, name: str) -> tuple[Column, Column]:
    found = F.filter(col(fields), lambda f: f["name"] == name)
    return F.transform(found, lambda f: f["value"]), (F.size(found) > 1) | F.exists(found, lambda f: f["listed"])


def form_text(fields, name: str) -> Column:
    """The value of a field that is there once and makes no list, else NULL."""
    values, listed = _values(fields, name)
    return F.when(~listed, F.get(values, F.lit(0)))


def form_ids(fields, name: str) -> Column:
    """The ids of a field that makes a list, else NULL."""
    values, listed = _values(fields, name)
    return F.when(listed, F.transform(values, digits_id))
