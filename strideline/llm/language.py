"""Language identification that weighs the text against what its page and host suggest."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.frames import carried, materialize

#: The class of texts that read like no known language.
UNKNOWN = "und"

#: Main language of country suffixes of addresses.
SUFFIX_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "co": "es", "de": "de", "es": "es", "fr": "fr",
    "ie": "en", "it": "it", "mx": "es", "nl": "nl", "nz": "en", "pl": "pl", "pt": "pt", "uk": "en", "us": "en",
}

_BUCKETS = 1 << 16
#: Likelihood of a trigram that a language's sample lacks; below that of three arbitrary bytes.
_UNSEEN = 3e-9
#: The most that one trigram counts against a language, so that a key or a number within a sentence does not outweigh it.
_MOST_AGAINST = 2.0


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that start at each position; the last two positions wrap."""
    wide = data.astype(np.uint32)
    code = (wide << 16) | (np.roll(wide, -1) << 8) | np.roll(wide, -2)
    return (code * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of byte trigrams by language, and of single bytes in any of them."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    single: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Mean log-likelihood of a trigram of each text, by language and, last, as unordered bytes; 0 for texts too short."""
        raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        out = np.zeros((len(raw), len(self.languages) + 1))
        sizes = np.array([len(r) for r in raw])
        rows = np.flatnonzero(sizes >= 3)
        if len(rows):
            data = np.frombuffer(b"".join(raw[i] for i in rows), dtype=np.uint8)
            ends = np.cumsum(sizes[rows])
            starts = ends - sizes[rows]
            codes = _trigrams(data)
            inside = np.ones(len(data), dtype=np.float32)
            inside[ends - 1] = inside[ends - 2] = 0
            bytewise = self.single.take(data)
            bytewise = bytewise + np.roll(bytewise, -1) + np.roll(bytewise, -2)
            for k in range(len(self.languages)):
                found = np.maximum(self.trigrams[k].take(codes), bytewise - _MOST_AGAINST)
                out[rows, k] = np.add.reduceat(found * inside, starts, dtype=np.float64)
            out[rows, -1] = np.add.reduceat(bytewise * inside, starts, dtype=np.float64)
            out[rows] /= (sizes[rows] - 2)[:, None]
        return out


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample_rows: int = 4000) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows of each language, chosen by a hash of id and text.

    A language with fewer rows gives all of them, so every label is in the
    model. Rows without a label or with a text of under three bytes are passed
    over. With no labelled row at all the model knows no language, and every
    text is ``und``.
    """
    labelled = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col, F.lit(5)).alias("place"))
    labelled = labelled.where(F.col("label").isNotNull() & (F.octet_length("text") >= 3)).withColumn("place", F.shiftrightunsigned("place", 11) / F.lit(2.0**53))
    limits = labelled.groupBy("label").agg(F.greatest(F.lit(sample_rows) / F.count("*"), F.min("place")).alias("limit"))
    chosen = labelled.join(F.broadcast(limits), "label").where("place <= limit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        single = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_py().lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
                if len(data) >= 3:
                    grams[label] = grams.get(label, 0) + np.bincount(_trigrams(data)[:-2], minlength=_BUCKETS)
                    single += np.bincount(data, minlength=256)
        rows = [(k, zlib.compress(v.astype("<i8").tobytes(), 1)) for k, v in [*grams.items(), (None, single)]]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["label", "counts"])

    totals: dict[str | None, np.ndarray] = {}
    for row in chosen.select("label", "text").repartition(4).mapInArrow(count, "label string, counts binary").collect():
        totals[row.label] = totals.get(row.label, 0) + np.frombuffer(zlib.decompress(row.counts), dtype="<i8")
    languages = tuple(sorted(k for k in totals if k is not None))
    logs = [np.log(totals[k] / totals[k].sum() + _UNSEEN) for k in languages]
    single = totals.get(None, np.zeros(256, dtype=np.int64))
    mixed = 0.6 * single / max(1, single.sum()) + 0.4 / 128  # junk may hold bytes that no labelled text has
    return LanguageModel(languages, np.array(logs, dtype=np.float32), np.log(mixed).astype(np.float32))


def declared_language(html: Column) -> Column:
    """The two-letter language that a page's ``html`` tag declares; NULL if none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2})\b", 1)), F.lit(""))


def visible_text(html: Column) -> Column:
    """The page without its scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>|&#?\w+;", " ")


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without port; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    keep: list[str],
    text_col: str = "text",
    host_col: str | None = None,
    declared_col: str | None = None,
    text_weight: int = 100,
    host_weight: float = 10.0,
    declared_trust: float = 0.9,
    suffix_trust: float = 0.6,
) -> DataFrame:
    """The columns ``keep`` of every row with ``language``, ``probability`` and ``accepted``.

    Bayes' rule joins four kinds of evidence, each optional: the text (its mean
    trigram likelihood times at most ``text_weight`` trigrams, as neighbours
    are not independent), the language declared by the page's markup, that of
    the address suffix, and how the host's other texts read. Host shares are
    smoothed towards those of the domain (the last two labels) and these
    towards those of all rows, each counting like ``host_weight`` texts.

    ``language`` is ``und`` and ``accepted`` false where the text reads more
    like unordered bytes than like any language. NULL, empty and very short
    texts are judged by the other evidence and accepted. NULL evidence counts
    for nothing; repeated rows are judged one by one.
    """
    classes = [*model.languages, UNKNOWN]
    null = F.lit(None).cast("string")
    evidence = {
        "host": F.col(host_col) if host_col else null,
        "declared": F.lower(F.substring(F.col(declared_col), 1, 2)) if declared_col else null,
        "body": F.col(text_col),
    }
    plain = carried(rows.select(*keep, *{c for c in (host_col, declared_col, text_col) if c and c not in keep}), **evidence)
    plain = plain.select(F.struct(*[F.col("row")[c].alias(c) for c in keep]).alias("row"), *evidence)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, held, size = [], [], 0
            for text in batch.column(3):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= 1_000_000:
                    scores.append(model.score(held))
                    held, size = [], 0
            if held:
                scores.append(model.score(held))
            found = np.concatenate(scores) if scores else np.zeros((0, len(classes)))
            lengths = pa.array([len(t) if t is not None else 0 for t in (x.as_py() for x in batch.column(3))], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(classes)), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists, lengths], ["row", "host", "declared", "reading", "length"])

    schema = plain.drop("body").schema.add("reading", T.ArrayType(T.DoubleType())).add("length", T.LongType())
    scored = plain.mapInArrow(read, schema)
    odds = lambda logs: F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    shares = lambda column: F.transform(column, lambda x: x / F.aggregate(column, F.lit(0.0), lambda a, b: a + b))
    scored = scored.withColumn("reading", F.transform("reading", lambda x: x * F.greatest(F.lit(0), F.least(F.lit(text_weight), F.col("length") - 2))))
    scored = materialize(scored.withColumn("odds", odds(F.col("reading"))).withColumn("own", shares(F.col("odds"))).drop("odds"))

    total = lambda column: F.array(*[F.sum(F.col(column)[k]) for k in range(len(classes))])
    smooth = lambda sums, count, above: F.zip_with(sums, above, lambda s, a: (s + host_weight * a) / (count + host_weight))
    hosts = scored.groupBy("host").agg(total("own").alias("sums"), F.count("*").alias("texts"))
    hosts = materialize(hosts.withColumn("domain", F.regexp_extract(F.coalesce("host", F.lit("")), r"([^.]+\.[^.]+)$", 1)))
    domains = hosts.groupBy("domain").agg(total("sums").alias("domain_sums"), F.sum("texts").alias("domain_texts"))
    overall = hosts.agg(total("sums"), F.sum("texts")).first()
    everywhere = [((s or 0.0) + 1 / len(classes)) / ((overall[1] or 0) + 1) for s in overall[0]]
    domains = domains.select("domain", smooth(F.col("domain_sums"), F.col("domain_texts"), F.array(*map(F.lit, everywhere))).alias("above"))
    hosts = hosts.join(domains, "domain").select(F.col("host").alias("of_host"), "sums", "texts", "above")

    names = F.array(*map(F.lit, classes))
    suffixes = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])

    def claim(language: Column, trust: float) -> Column:
        """Log-likelihood of the claim under each class; an unknown language tells nothing."""
        known = F.array_contains(F.array(*map(F.lit, model.languages)), language) if model.languages else F.lit(False)
        miss, none = math.log((1 - trust) / max(1, len(classes) - 2)), math.log(1 / max(1, len(classes) - 1))
        return F.transform(names, lambda c: F.when(~F.coalesce(known, F.lit(False)), 0.0).when(c == UNKNOWN, none).when(c == language, math.log(trust)).otherwise(miss))

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    others = F.zip_with("sums", "own", lambda s, o: F.greatest(s - o, F.lit(0.0)))
    prior = F.transform(smooth(others, F.col("texts") - 1, F.col("above")), lambda p: F.log(p + 1e-6))
    fused = scored.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    fused = fused.withColumn("suffix", suffixes[F.regexp_extract(F.coalesce("host", F.lit("")), r"\.([a-z]{2})$", 1)])
    fused = fused.withColumn("log", add(add(F.col("reading"), prior), add(claim(F.col("declared"), declared_trust), claim(F.col("suffix"), suffix_trust))))
    fused = fused.withColumn("odds", odds(F.col("log"))).withColumn("share", shares(F.col("odds")))
    best = F.element_at(names, F.array_position("share", F.array_max("share")).cast("int"))
    senseless = (best == UNKNOWN) & (F.col("length") >= 3)
    return fused.select(
        *[F.col("row")[c].alias(c) for c in keep], best.alias("language"), F.array_max("share").alias("probability"), (~senseless).alias("accepted")
    )
