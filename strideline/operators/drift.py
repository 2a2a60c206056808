"""How the shape of landed payloads changes from month to month."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.functions.json import is_valid_json

_TYPES = {dict: "object", list: "list", str: "string", bool: "boolean", int: "number", float: "number"}


def value_types(value, path: str = "$") -> Iterator[tuple[str, str]]:
    """The path and type of a parsed JSON value and of all values inside it; ``null`` has none."""
    open_values = [(path, value)]
    while open_values:
        path, value = open_values.pop()
        if value is None:
            continue
        yield path, _TYPES[type(value)]
        if isinstance(value, dict):
            open_values.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            open_values.extend((f"{path}[]", inner) for inner in value)


def payload_types(raw: DataFrame) -> DataFrame:
    """``kind, month, path, type`` of all values in valid payloads, and one row without a path for each kind and month.

    JSON nests without limit, which no fixed expression follows, so payloads are
    walked in Arrow batches. A batch gives each path and type once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for kind, month, payload in zip(*(c.to_pylist() for c in batch.columns)):
                found.add((kind, month, None, None))
                found.update((kind, month, *typed) for typed in value_types(json.loads(payload)))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.string(), pa.string()))], ["kind", "month", "path", "type"])

    valid = raw.where(F.col("error").isNull() & is_valid_json(F.col("payload")))
    payloads = valid.select("kind", F.to_date(F.trunc("fetched_at", "MM")).alias("month"), "payload")
    return payloads.mapInArrow(run, "kind string, month date, path string, type string").distinct()


def payload_schema_drift(raw: DataFrame) -> DataFrame:
    """Every path whose types differ from the latest earlier month with payloads of the kind.

    ``change`` is ``appeared`` if the path had no type before, ``vanished`` if it
    has none now, else ``retyped``. A kind's first month is no change.
    """
    types = payload_types(raw).groupBy("kind", "month", "path").agg(F.array_sort(F.collect_set("type")).alias("types"))
    in_order = Window.partitionBy("kind").orderBy("month")
    months = types.where("path is null").select("kind", "month", F.lag("month").over(in_order).alias("last"), F.lead("month").over(in_order).alias("next"))
    found = types.where("path is not null").join(months, ["kind", "month"])
    now = found.where("last is not null").select("kind", "month", "path", F.lit(None).cast("array<string>").alias("old"), F.col("types").alias("new"))
    then = found.where("next is not null").select("kind", F.col("next").alias("month"), "path", F.col("types").alias("old"), F.lit(None).cast("array<string>").alias("new"))
    none = F.array().cast("array<string>")
    both = now.union(then).groupBy("kind", "month", "path")
    both = both.agg(F.coalesce(F.max("old"), none).alias("old_types"), F.coalesce(F.max("new"), none).alias("new_types")).where("old_types != new_types")
    change = F.when(F.size("old_types") == 0, "appeared").when(F.size("new_types") == 0, "vanished").otherwise("retyped")
    return both.select("kind", "month", "path", change.alias("change"), "old_types", "new_types")
