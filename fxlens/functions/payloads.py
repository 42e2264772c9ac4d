"""Parsing of landed rate payloads.

A payload is JSON text with a ``result`` status and a ``rates`` object from
currency code to rate. Both are parsed as variants, which keeps each value's
JSON type: a status must be a JSON string, and a rate may be a JSON number or a
string holding a number, so that a quoted value neither nulls the map nor
passes for a number when it is text such as ``N/A``. Spark's JSON reader keeps
a key that appears twice as two map entries; ``last_wins_entries`` keeps the
later one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.functions.numbers import read_number

#: The two payload fields the jobs use; the rest of the object is ignored.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("result", T.VariantType()),
    T.StructField("rates", T.MapType(T.StringType(), T.VariantType())),
])

#: Variant types that hold a JSON number.
_NUMERIC = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"


def parse_payload_struct(payload: Column) -> Column:
    """``struct<result variant, rates map<string, variant>>``; NULL for a NULL payload."""
    return F.from_json(payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})


def is_json_object(payload: Column) -> Column:
    """True when the whole text is one well-formed JSON object.

    Spark's JSON functions ignore what follows the first value. The text is
    therefore read as the only element of an array and as the only value of an
    object; no trailing text closes both.
    """
    one = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"x":'), payload, F.lit("}"))).isNotNull()
    return F.coalesce(payload.rlike(r"^\s*\{") & one & closed, F.lit(False))


def json_string(value: Column) -> Column:
    """The text of a variant holding a JSON string; NULL for any other type."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))


def json_rate(value: Column) -> Column:
    """A rate from a variant: a JSON number, or a string that reads as a number."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == F.lit("STRING"), read_number(value.cast("string")))
        .when(kind.rlike(_NUMERIC), F.try_variant_get(value, "$", "double"))
    )


def is_unreadable_text(value: Column) -> Column:
    """True for a JSON string value that does not read as a number."""
    return F.coalesce(
        (F.schema_of_variant(value) == F.lit("STRING")) & read_number(value.cast("string")).isNull(),
        F.lit(False),
    )


def last_wins_entries(rates: Column) -> Column:
    """Map entries with repeated keys collapsed to their last occurrence.

    A map whose keys are all distinct, the usual case, is returned as its
    entries after one hash-set pass over the keys. Otherwise entries are tagged
    with their position, sorted by key and position, and an entry is kept when
    the next one in that order has another key. The result is an array of
    ``struct<key, value>`` with distinct keys.
    """
    entries = F.map_entries(rates)
    distinct = F.size(F.array_distinct(F.map_keys(rates))) == F.size(rates)
    return F.when(distinct, F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))) \
        .otherwise(_collapse_repeats(entries))


def _collapse_repeats(entries: Column) -> Column:
    tagged = F.transform(
        entries,
        lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"), e["value"].alias("value")),
    )
    ordered = F.array_sort(tagged, lambda a, b: _compare_key_pos(a, b))
    # Each entry meets its successor in one pass; naming ``ordered`` inside a lambda would sort it anew for every entry.
    marked = F.zip_with(
        ordered, F.slice(ordered, 2, F.size(ordered)),
        lambda e, after: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                  F.coalesce(after["key"] != e["key"], F.lit(True)).alias("last")),
    )
    return F.transform(F.filter(marked, lambda e: e["last"]), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def _compare_key_pos(a: Column, b: Column) -> Column:
    return (
        F.when(a["key"] < b["key"], F.lit(-1))
        .when(a["key"] > b["key"], F.lit(1))
        .when(a["pos"] < b["pos"], F.lit(-1))
        .when(a["pos"] > b["pos"], F.lit(1))
        .otherwise(F.lit(0))
    )
