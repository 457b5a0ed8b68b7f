"""The corpus operators over the tables of a data folder.

Each job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``, reads
the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (exact_dedup, hard_negatives, language_model, mixing, neighbours, packing, ranked_search, repeats,
                        sharding, simhash, token_counts, token_files, toxicity)
from bourse.session import work_dir

SHARDS = 24
SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.7
CONTEXT_TOKENS = 4096  # longer documents don't fit the model's context


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def without_spaces(text: str) -> Column:
    """The text without ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return)."""
    found = F.col(text)
    for space in " \t\n\x0b\x0c\r":
        found = F.replace(found, F.lit(space), F.lit(""))
    return found


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a mix that lifts small sources."""
    docs = documents(spark, root)
    return mixing.mix_order(docs, mixing.smoothed_weights(docs))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose texts differ at most in white space; the longest original of each group stays."""
    return exact_dedup.exact_duplicates(documents(spark, root), without_spaces("text"), F.char_length("text"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards that only their id and the shard count decide."""
    return sharding.shard_documents(documents(spark, root), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document, and whether they are more than the model's context holds."""
    return token_counts.count_tokens(documents(spark, root), vocabulary("piece_bpe_32k.model")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of documents in each training sequence, with a checksum of their ids."""
    pieces = packing.pack_documents(documents(spark, root), vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints over 3-word shingles, and the groups within 3 bits."""
    return simhash.near_duplicates(documents(spark, root), shingle=3, max_bits=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokenised corpus, then read each document's place and checksum back from the files."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, root), vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words per document that repeat a passage of 35 words or more, and a checksum of the rest."""
    return repeats.remove_repeats(documents(spark, root), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors to every fiftieth one."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, count=5)


def held_out(id_column: str) -> Column:
    """A third of the documents that no classifier is fitted on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    machine = toxicity.train(docs, labels.filter(~held_out("doc_id")))
    return toxicity.score(docs, machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, to find leaked test material."""
    return ranked_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), count=10)


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Negatives for contrastive training of every hundredth vector; every seventh label is moved by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0, label)


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = language_model.score_texts(documents(spark, root), ~kept_out, vocabulary("piece_bpe_32k.model"))
    return scored.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
