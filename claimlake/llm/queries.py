"""Corpus jobs over a folder of source tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import session
from claimlake.llm import (
    alignment, cotraining, decontaminate, licenses, line_chunks, main_text, packing, rule_votes, sharding, simhash, token_files,
    vector_codes,
)
from claimlake.llm.shared import new_folder

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of the machine that submits the job, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table, in a session set up for whole texts in Python tasks."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")  # texts may be long
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, by the co-trained content and metadata classifiers."""
    return cotraining.classify(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that stood in the corpus before."""
    return line_chunks.drop_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the place of the passage."""
    found = decontaminate.overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.drop("doc")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the weighted quality rules keep it."""
    judged = rule_votes.judge(table(spark, tables_dir, "documents"), carried=["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "good_probability", "votes",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of 2,048 tokens.

    ``tokenizer`` is the path of a tokenizer file on the machine that submits the job; the
    folder in the environment variable ``TOKENIZER_DIR`` holds the default one.
    """
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return packing.pack(docs, f.read()).select(
            "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
        )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text.extract(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight with nearly equal sizes, and its place there."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, one row per statement."""
    return licenses.scan(table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how usual that is in the corpus.

    ``tokenizers`` is the folder of their files.
    """
    definition, model = tokenizer_file(BYTE_TOKENIZER, tokenizers).decode(), tokenizer_file(PIECE_TOKENIZER, tokenizers)
    rows = alignment.align(table(spark, tables_dir, "documents"), definition, model, digests=True)
    return rows.withColumnRenamed("groups", "groups_sha256")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with its error and that of all embeddings of its label."""
    coded, codebooks = vector_codes.compress(table(spark, tables_dir, "embeddings"))
    digest = F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", digest)


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's token ids lie in files written for the whole corpus, with a checksum of what is read back."""
    path = new_folder(spark, "tokens")
    token_files.write(table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizers).decode(), path)
    return token_files.read(spark.read.schema(token_files.SEGMENTS).parquet(path))
