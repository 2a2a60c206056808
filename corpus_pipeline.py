"""From raw documents to packed training sequences: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.frames import carried, materialize
from strideline.llm.language import fit_language_model, identify_languages
from strideline.llm.line_dedup import drop_repeated_lines
from strideline.llm.mixture import mix_documents
from strideline.llm.packing import pack
from strideline.llm.simhash import drop_near_duplicates
from strideline.session import run_dir, send_small_batches


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like a language; the others go."""
    send_small_batches(spark)
    found = identify_languages(docs, fit_language_model(docs), ["doc_id"], host_col="source")
    rejected = materialize(found.where("not accepted and doc_id is not null").select(F.col("doc_id").alias("rejected_id")).distinct())
    return carried(docs, key=F.col("doc_id")).join(rejected, F.col("key") == F.col("rejected_id"), "left_anti").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go."""
    send_small_batches(spark)
    return _recounted(drop_repeated_lines(docs, drop_emptied=True))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at three bits or fewer."""
    send_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them; a document at a cut ends there."""
    send_small_batches(spark)
    return _recounted(mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    send_small_batches(spark)
    return pack(docs, capacity=1024, end_id=0)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    out = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{out}/{number}")
    return docs
