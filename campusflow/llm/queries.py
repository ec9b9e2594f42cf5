"""The operators applied to the corpus tables of one folder.

Each function reads whole tables (`documents`, `labels`, `benchmark`), works on
every row with production settings, and returns the operator's result as
numbers and digests, one row for a document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.fill_in_middle import fill_in_middle, restored
from campusflow.llm.hard_negatives import mine_hard_negatives
from campusflow.llm.line_labels import fit_line_model, score_documents
from campusflow.llm.quality_rules import fit_rules, judge
from campusflow.llm.question_templates import benchmark_matches
from campusflow.llm.repeated_bytes import remove_repeated_bytes
from campusflow.llm.sequence_packing import cut, pack
from campusflow.llm.sharding import assign_shards
from campusflow.llm.shared_passages import remove_shared_passages
from campusflow.llm.similar_lines import repeated_lines
from campusflow.llm.similar_sets import similar_groups
from campusflow.llm.text_stats import COUNTS
from campusflow.llm.token_ids import decode, encode

SHARDS = 40
#: Ends each document in a training sequence.
END_ID = 2
#: A score from here on predicts a good document.
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts of each document and whether the learned quality rules keep it."""
    docs = table(spark, folder, "documents")
    judged = judge(docs, fit_rules(docs, table(spark, folder, "labels")), keep_text=False)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")


def without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one has."""
    left = remove_shared_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def lines_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an equal or similar earlier line stands for."""
    return repeated_lines(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; those with `held_out` took no part in learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents")
    model = fit_line_model(docs, table(spark, folder, "labels").where(~held_out))
    scored = score_documents(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document and benchmark item that it holds, verbatim or with other values."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _tokenizer_file(given: str | None) -> str:
    return given or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    tokenizer_file = _tokenizer_file(tokenizer_file)
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file)
    encoded = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode(encoded, tokenizer_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents with similar sets of 4-word shingles that each belongs to."""
    return similar_groups(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document in 40 shards of nearly equal bytes."""
    placed, _ = assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document's bytes without 100-byte strings that occur earlier."""
    left = remove_repeated_bytes(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Training sequence of 1,024 tokens, and place in it, of each piece of each document."""
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), _tokenizer_file(tokenizer_file))
    pieces = cut(encoded.select("doc_id", "token_ids"), end_id=END_ID).select("doc_id", "piece", "start", "size", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces).withColumnRenamed("size", "length")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digest of each document's fill-in-the-middle text, and the digest of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th row of `embeddings`, scored in 256ths of a component; every 7th row has the next label."""
    rows = table(spark, folder, "embeddings").where("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label")
    scaled = F.expr("transform(embedding, x -> bigint(floor(256 * double(x))))").alias("vector")
    return mine_hard_negatives(rows.select("vec_id", label, scaled), F.col("vec_id") % 50 == 0)
