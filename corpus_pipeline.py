"""From raw documents to packed training sequences.

Each stage is ``(name, function)``; a function takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the stage before kept and ``sf_dir`` the folder with the
other tables, and returns a DataFrame. All but the last return documents with all
their columns and ``_row_key``, which the first stage gives to each row. Later
stages decide by this key, so rows that share a ``doc_id`` or have none are told
apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from bourse.session import work_dir


KEY = "_row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row; new keys are written to the shared folder, so that they never change."""
    if KEY in docs.columns:
        return docs
    folder = work_dir(spark, "keyed")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = dropped.select(F.col(KEY).alias("dropped"))
    return docs.join(dropped, docs[KEY] == dropped["dropped"], "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier, learned from the labelled ones, finds toxic.

    Each row is judged by itself, so the key is added to the result: writing that fixes it.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = toxicity.train(docs, labels.filter(~jobs.held_out("doc_id")))
    kept = toxicity.reject(docs, machine, jobs.TOXIC_SCORE)
    return kept if KEY in docs.columns else kept.withColumn(KEY, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of documents that differ in white space only."""
    docs = _keyed(spark, docs)
    found = exact_dedup.exact_duplicates(docs, jobs.without_spaces("text"), F.char_length("text"), KEY,
                                         order=F.col("doc_id"))
    return _without(docs, found.filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    docs, folder = _keyed(spark, docs), work_dir(spark, "near-copies")
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3, id_column=KEY)
    found.select(KEY, "component_id").join(docs.select(KEY, "doc_id"), KEY).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY))
    (members.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"), first.alias("first")).filter("size > 1")
     .select("component_id", F.col("first")[KEY].alias("kept")).write.parquet(f"{folder}/groups"))
    # Read again, both sides are dealt out for this join alone, which lets Spark split a very large group.
    return _without(docs, members.join(spark.read.parquet(f"{folder}/groups"), "component_id").filter(F.col(KEY) != F.col("kept")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that any stretch holds the sources at their target weights."""
    docs = _keyed(spark, docs)
    return mixing.mixed(docs, mixing.smoothed_weights(docs), KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack neighbouring documents of the mix into training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written to the shared folder before the next stage."""
    docs, folder = jobs.documents(spark, sf_dir), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
