"""The training-data jobs: each takes (spark, data_dir) and returns one result table.

``data_dir`` holds documents, benchmark, labels, pages and embeddings as Parquet
tables. Texts, ids and spans stay in the operators; these results carry their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    contamination,
    filter_audit,
    html_text,
    language_model,
    licenses,
    quality,
    repeats,
    sentencepiece_bpe,
    shards,
    simhash,
    spelling,
    top_k,
    vector_search,
)
from tidepool.llm.storage import stored
from tidepool.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return sentencepiece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids, and of the text they decode to, per document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return sentencepiece_bpe.with_token_ids(docs, tokenizer(), decoded_text=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _held_out(share: int, remainder: int) -> Column:
    """Whether a document is kept from training: by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Discriminant:
    """The discriminant learnt from all labelled documents that are not held out; ``docs`` has statistics."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs.where(~_held_out(5, 0)).select("doc_id", "statistics").join(known, "doc_id"), "label")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 or more predicts good quality."""
    docs = stored(quality.with_statistics(_read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "statistics"))
    model = quality_model(docs, _read(spark, data_dir, "labels"))
    return quality.with_score(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.with_main_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document, closest first."""
    found = licenses.with_licenses(_read(spark, data_dir, "documents").select("doc_id", "text"))
    ranked = F.transform(F.map_entries("licenses"), lambda e: F.struct((-e["value"]).alias("s"), e["key"].alias("license")))
    ranked = F.array_sort(ranked)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), ranked["license"].alias("licenses"),
                        (-F.get(ranked, F.lit(0))["s"]).alias("best_score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    vectors = _read(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under the attention model and under word frequencies."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.with_scores(docs, ~_held_out(7, 2), tokenizer(), keep_text=False)
    return scored.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because a 400-byte string around them occurs again."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return repeats.without_repeats(docs, 400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    dealt = shards.shard_by_bytes(_read(spark, data_dir, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), most=3, words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages of 13 words, and whether they contaminate it."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_matches(docs, _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, for each of the 120 orders of applying them."""
    docs = _read(spark, data_dir, "documents")
    failing = filter_audit.failing_ids(docs)
    marks = _read(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part")).join(marks, "doc_id", "left")
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    found = filter_audit.audit_orders(stored(rows), failing, "part", losses)
    return found.withColumn("filter_order", F.concat_ws("", "filter_order"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every vector whose id is divisible by 50, in steps of 1/256."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = _read(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("embedding"))
    return top_k.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of at least 7 letters that occur twice or more, with the frequent word each is a variant of."""
    counts = spelling.word_counts(_read(spark, data_dir, "documents"))
    return spelling.spelling_groups(stored(counts.where("n >= 2")))
