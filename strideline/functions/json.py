"""JSON payloads as Spark variants.

Payloads land as JSON text. They are parsed once into ``VARIANT`` values;
a path lookup on a variant is SQL NULL only when the key is missing, while an
explicit JSON ``null`` stays a variant null. That distinction drives the
defaulting rules of the normalisers.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _single_value(text: Column) -> Column:
    # The variant parser stops after the first value, so text with trailing
    # content would pass it alone. Such text may close one kind of bracket put
    # around it, but not both: the value must be the only element of a list and
    # the only member of an object.
    alone_in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return alone_in_list & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse objects that repeat a key, which are valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """Variant of ``text``, or SQL NULL when the text is not exactly one valid JSON value."""
    return F.when(_single_value(text), F.try_parse_json(text))


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value (``null``, ``{}`` and ``[]`` included)."""
    return F.coalesce(parse_json(text).isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """``ARRAY<VARIANT>`` of a JSON list, or SQL NULL when ``v`` is not a list."""
    return F.try_variant_get(v, "$", "array<variant>")
