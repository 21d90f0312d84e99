"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their
columns; the last one adds token ids. ``run`` writes every stage's result to the
session's shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import contamination, quality, queries, repeats, sentencepiece_bpe, simhash
from tidepool.llm.storage import stored
from tidepool.sources.tables import table_path


#: Bytes of the strings that the repeat stage cuts when they occur again. A passage of 50 words
#: takes about 320, and copies often begin or end a few words apart.
REPEAT_BYTES = 250


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that none meets a name that an operator uses."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("__others"))


def _unpacked(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("__others").getField(c).alias(c) for c in columns], *added)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more.

    A NULL text is scored as an empty one, repeated rows alike. Without labelled documents
    every score is 0.5 and all stay.
    """
    measured = stored(quality.with_statistics(_packed(docs)))
    model = queries.quality_model(measured, spark.read.parquet(table_path(data_dir, "labels")))
    return _unpacked(quality.with_score(measured, model).where("score >= 0.3"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHash: that with the smallest id.

    Rows that repeat an id count as one document, of which one row stays; those without an
    id stay. Texts without words, NULL included, are one group.
    """
    groups = simhash.near_duplicates(docs, most=3, words=3)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select([F.col(f"`{c}`") for c in docs.columns]).unionByName(docs.where("doc_id is null"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without strings of ``REPEAT_BYTES`` that occur again; documents left without words go.

    All occurrences are cut, so a row that repeats another's long text goes with it, and so
    do NULL and empty texts. ``n_chars`` follows the text.
    """
    cut = repeats.without_repeats(_packed(docs), REPEAT_BYTES, as_text=True)
    left = _unpacked(cut.withColumn("text", F.col("kept")).where(F.col("text").rlike(r"\S")), docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words inside benchmark passages.

    A text without words, NULL included, has none inside and stays, as do repeated rows.
    """
    found = contamination.benchmark_matches(_packed(docs), spark.read.parquet(table_path(data_dir, "benchmark")))
    return _unpacked(found.where("n_hit = 0 or 20 * n_hit < n_words"), docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with packed SentencePiece ``token_ids`` and the ``decoded_text`` they stand for.

    A NULL text has only the begin and end ids. Columns of these names are replaced.
    """
    new = ("token_ids", "decoded_text")
    encoded = sentencepiece_bpe.with_token_ids(_packed(docs), queries.tokenizer(), decoded_text=True)
    return _unpacked(encoded, [c for c in docs.columns if c.lower() not in new], *new)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
