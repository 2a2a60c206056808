"""A batch of landed fetches typed once per kind.

A sync needs each payload several times: to stage it, to quarantine what is
rejected, to find the days it touches, to classify its outcome and to
summarise the sync. Parsing JSON is the expensive part, so the batch is typed
once per kind and the narrow typed rows (not the payload text) are kept for
the duration of the sync.

Each kind is typed in its own way, and a landing table stores them mixed. The
batch is therefore read once and stored by kind first, so that typing a kind
reads the payloads of that kind alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strideline.operators import normalize as N
from strideline.operators import outcomes as O
from strideline.session import file_system, run_dir

_KEYS = ["fetch_id", "user_id", "date"]

#: How a split batch is stored: by kind if the kind is typed, and apart from those the failed fetches and all other kinds.
PART, FAILED, OPAQUE = "part", "failed", "opaque"
TYPED_KINDS = ["activities", *[spec.kind for spec in N.OBJECT_KINDS]]


def part_of_fetch() -> Column:
    """The part of a split batch that a fetch belongs to."""
    typed = F.when(F.col("kind").isin(TYPED_KINDS), F.col("kind")).otherwise(OPAQUE)
    return F.when(F.col("error").isNotNull(), FAILED).otherwise(typed)


class ParsedBatch:
    """Typed rows of every kind of one batch, shared by the steps of a sync until :meth:`release`.

    With ``keep`` false nothing is stored: for a single step that needs one or
    two kinds.
    """

    def __init__(self, batch: DataFrame, keep: bool = True):
        self._cached: list[DataFrame] = []
        self._folder = run_dir(batch.sparkSession, "parsed_batch") if keep else None
        self.batch = self._split(batch) if keep else batch.withColumn(PART, part_of_fetch())
        part = lambda name: self.batch.where(F.col(PART) == name)
        self.objects: dict[str, DataFrame] = {}
        for spec in N.OBJECT_KINDS:
            typed = N.typed_payloads(part(spec.kind), spec, dedup=False)
            raw = F.when(F.col("problem").isNotNull(), F.coalesce(F.to_json(F.col("v")), F.col("payload")))
            self.objects[spec.kind] = self._keep(
                typed.select(*_KEYS, "kind", "extracted_at", *spec.columns, "problem", "yields", raw.alias("raw"))
            )
        lists = N.activity_payloads(part("activities"), dedup=False)
        self.activity_lists = self._keep(
            lists.select(
                *_KEYS,
                "kind",
                "extracted_at",
                "problem",
                (F.size("elements") == 0).alias("empty"),
                F.when(F.col("problem").isNotNull(), F.coalesce(F.to_json(F.col("v")), F.col("payload"))).alias("raw"),
            )
        )
        self.activity_elements = self._keep(N.typed_activity_elements(part("activities"), dedup=False))
        self.failed = part(FAILED).select(*_KEYS, "kind", "fetched_at", "error")
        self.opaque = part(OPAQUE).select(*_KEYS, "kind", "fetched_at", "error", N.parse_json(F.col("payload")).alias("v"))

    def _split(self, batch: DataFrame) -> DataFrame:
        batch.withColumn(PART, part_of_fetch()).write.partitionBy(PART).parquet(self._folder)
        return batch.sparkSession.read.schema(StructType([*batch.schema.fields, StructField(PART, StringType())])).parquet(self._folder)

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._folder:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return df

    def release(self) -> None:
        """Drop the typed rows and the copy of the batch; what was derived from them must be written by then."""
        for df in self._cached:
            df.unpersist()
        self._cached = []
        if self._folder:
            fs, folder = file_system(self.batch.sparkSession, self._folder)
            fs.delete(folder, True)
            self._folder = None

    def normalized(self, kind: str) -> DataFrame:
        """The ``normalize_*`` rows of an object kind (copies of a fetch included)."""
        spec = next(s for s in N.OBJECT_KINDS if s.kind == kind)
        return self.objects[kind].where("yields").select(*_KEYS, *spec.columns, "extracted_at")

    def activities(self) -> DataFrame:
        """Accepted activity elements in the ``normalize_activities`` shape."""
        accepted = self.activity_elements.where(F.col("problem").isNull())
        return accepted.select("fetch_id", "position", "user_id", "date", *N.ACTIVITY_COLUMNS, "extracted_at")

    def rejects(self) -> DataFrame:
        """Rejected activity elements and whole payloads, as in the quarantine."""
        cols = N.REJECT_COLUMNS
        no_position = F.lit(None).cast("int").alias("position")
        out = (
            self.activity_elements.where(F.col("problem").isNotNull())
            .select(*_KEYS, "position", "kind", F.col("problem").alias("reason"), "raw")
            .select(*cols)
        )
        out = out.unionByName(
            self.activity_lists.where(F.col("problem").isNotNull())
            .select(*_KEYS, no_position, "kind", F.col("problem").alias("reason"), "raw")
            .select(*cols)
        )
        for typed in self.objects.values():
            out = out.unionByName(
                typed.where(F.col("problem").isNotNull())
                .select(*_KEYS, no_position, "kind", F.col("problem").alias("reason"), "raw")
                .select(*cols)
            )
        return out.dropDuplicates(["fetch_id", "position"])  # copies of a fetch are rejected once

    def touched(self) -> DataFrame:
        """Days of heart-rate rows and start days of accepted activities."""
        hr = self.normalized("heart_rate").select("user_id", "date")
        acts = self.activities().where(F.col("start_time").isNotNull()).select("user_id", F.to_date("start_time").alias("date"))
        return hr.unionByName(acts).distinct()

    def outcomes(self) -> DataFrame:
        """The outcome of every landed row (copies of a fetch included)."""
        parts = []
        for typed in self.objects.values():
            empty = ~F.col("yields") & F.col("problem").isNull()
            parts.append(
                typed.select(
                    *_KEYS, "kind", F.col("extracted_at").alias("fetched_at"),
                    O.classify(F.col("kind"), F.lit(None).cast("string"), F.col("problem").isNotNull(), empty).alias("outcome"),
                )
            )
        bad_elements = (
            self.activity_elements.where(F.col("problem").isNotNull()).select("fetch_id").distinct().withColumn("bad", F.lit(True))
        )
        lists = self.activity_lists.join(bad_elements, "fetch_id", "left")
        rejected = F.col("problem").isNotNull() | F.coalesce(F.col("bad"), F.lit(False))
        parts.append(
            lists.select(
                *_KEYS, "kind", F.col("extracted_at").alias("fetched_at"),
                O.classify(F.col("kind"), F.lit(None).cast("string"), rejected, F.coalesce("empty", F.lit(False))).alias("outcome"),
            )
        )
        parts.append(
            self.opaque.select(
                *_KEYS, "kind", "fetched_at",
                O.classify(F.col("kind"), F.col("error"), F.col("v").isNull(), N.is_empty_json(F.col("v"))).alias("outcome"),
            )
        )
        parts.append(
            self.failed.select(
                *_KEYS, "kind", "fetched_at", O.classify(F.col("kind"), F.col("error"), F.lit(False), F.lit(False)).alias("outcome")
            )
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*O.OUTCOME_COLUMNS)

