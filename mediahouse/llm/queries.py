"""The operators applied to whole tables, with the parameters they run with.

Every function takes the session and a folder that holds one ``<table>.parquet`` per
table, and returns one row per document, page, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.llm.decontamination import benchmark_passages
from mediahouse.llm.language import language, learn_languages
from mediahouse.llm.neighbours import NeighbourIndex
from mediahouse.llm.packing import pack_documents
from mediahouse.llm.passages import remove_repeated_passages
from mediahouse.llm.personal_data import KINDS, personal_data
from mediahouse.llm.quality import learn_quality, quality
from mediahouse.llm.sharding import proportional_shards
from mediahouse.llm.simhash import near_duplicates
from mediahouse.llm.toxicity import learn_toxicity, toxicity
from mediahouse.llm.urls import judge_urls

# Host, path and verdict of each rule for URLs.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The tokenizer's rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them,
    with the passage that counted most."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_quality(documents, labels.where(~held_out(3, 1)))
    found = documents.select("doc_id", held_out(3, 1).alias("held_out"), quality("text", model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.passage",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them,
    with the sentences to blame."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(documents, labels.where(~held_out(5, 0)))
    found = documents.select("doc_id", held_out(5, 0).alias("held_out"), toxicity("text", model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.sentences",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them, and whether the text
    is too unlike that language to be trusted."""
    documents = _table(spark, folder, "documents")
    model = learn_languages(documents.where(~held_out(4, 2)))
    found = documents.select("doc_id", held_out(4, 2).alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a checksum of the spans
    of the four kinds that are kept whatever their context."""

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:4]))
    found = _table(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:4]),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), rank_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, limit=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return NeighbourIndex(vectors).search(vectors.where("vec_id % 100 = 0"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, with the rule behind it."""
    rules = spark.range(1).select(
        F.explode(
            F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES))
        ).alias("rule")
    )
    return judge_urls(_table(spark, folder, "pages"), rules.select("rule.*"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in 24 shards with the same mixture of sources."""
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "source",
    )
    return proportional_shards(rows, "source", "doc_id", 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds too."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds, and how many of its words are theirs."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_passages(documents, _table(spark, folder, "benchmark")).select(
        "row.doc_id",
        F.col("found.words").alias("n_words"),
        F.col("found.hits").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.hits") > 0).alias("contaminated"),
    )
