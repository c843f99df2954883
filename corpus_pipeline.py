"""From raw documents to packed training sequences.

The stages run in order.  Each gets the documents that the one before kept, as a
written table, and all but the last return documents again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.llm.decontamination import benchmark_passages
from mediahouse.llm.packing import pack_documents
from mediahouse.llm.personal_data import redacted
from mediahouse.llm.queries import held_out, rank_file
from mediahouse.llm.simhash import one_of_each_group
from mediahouse.llm.toxicity import learn_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out(5, 0)))
    return docs.where(toxicity("text", model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=3, limit=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_passages(docs, benchmark).where("found.hits = 0").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    The documents between stages are written to a new folder in the session's
    checkpoint folder, or its warehouse where none is set.
    """
    sf_dir = sf_dir.rstrip("/")
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
