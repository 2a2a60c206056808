"""Corpus jobs over a folder of tables: each applies one operator to a whole table and shapes its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.decontamination import find_items
from strideline.llm.language import declared_language, fit_language_model, host_of, identify_languages, visible_text
from strideline.llm.line_dedup import drop_repeated_lines
from strideline.llm.merkle import folded, leaf_digest, manifest, siblings, text_of
from strideline.llm.mixture import mix_sizes
from strideline.llm.neighbours import fit_index, nearest_neighbours
from strideline.llm.packing import pack
from strideline.llm.search import ranked_search
from strideline.llm.secrets import find_secrets
from strideline.llm.sharding import interleave
from strideline.llm.simhash import near_duplicates
from strideline.llm.frames import materialize
from strideline.llm.token_counts import count_tokens
from strideline.llm.topk import exact_top_k
from strideline.llm.vectors import usable_vectors


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest by cosine to every fiftieth one, found through an index of all."""
    vectors = materialize(usable_vectors(table(spark, root, "embeddings"), "vec_id", "embedding"))
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"), k=5, index=fit_index(vectors))
    return found.withColumnRenamed("id", "vec_id")


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors of the highest inner product with every hundredth one, on components scaled to integers."""
    vectors = usable_vectors(table(spark, root, "embeddings"), "vec_id", "embedding")
    vectors = materialize(vectors.select("id", F.transform("vector", lambda x: F.floor(x * 1024)).alias("vector")))
    return exact_top_k(vectors, vectors.where("id % 100 = 0"), k=10).withColumnRenamed("id", "vec_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in every document, with counts and a digest for comparing two scans."""
    found = find_secrets(table(spark, root, "documents"))
    base = ["assign", "access", "hex"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_base = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(of_base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, to see which sections fill a training budget."""
    return count_tokens(table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many lines went."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_repeated_lines(docs, removed_col="removed_lines")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and web page; sources of documents count as their hosts."""
    docs, pages = table(spark, root, "documents"), table(spark, root, "pages")
    model = fit_language_model(docs)
    none = F.lit(None)
    rows = docs.select("doc_id", none.cast("long").alias("page_id"), F.col("source").alias("host"), none.cast("string").alias("declared"), "text").union(
        pages.select(none.cast("long"), "page_id", host_of(F.col("url")), declared_language(F.col("html")), visible_text(F.col("html")))
    )
    return identify_languages(rows, model, ["doc_id", "page_id"], host_col="host", declared_col="declared")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of one and a half times the corpus takes of every document."""
    return mix_sizes(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 40 shards of equal row counts and like mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = pack(table(spark, root, "documents"), capacity=1024, end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of the items, to drop or cut such documents."""
    found = find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, tried against texts that lost their line breaks in half of the documents."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, root, "documents")
    flattened = leaf_digest([F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in fields])
    altered = F.when((F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n")), flattened)
    proofs = manifest(docs, fields, altered=altered)
    refolded = folded(F.coalesce("altered", "leaf"), F.col("proof"))
    proofs = proofs.select(*[text_of(F.col(c)).alias(c) if c != "doc_id" else c for c in ("doc_id", "leaf", "subroot", "root")], F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), text_of(refolded).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10).withColumnRenamed("query_id", "item_id")
