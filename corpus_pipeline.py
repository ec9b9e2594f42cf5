"""Prepares a folder's `documents` for training, one written stage after another.

Each stage takes what the one before it kept. All but the last return documents
with their columns as they came, whatever they are named; the last replaces the
text by `n_tokens`, `token_ids` and `intact`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.quality_rules import REPETITIVE, fit_rules, judge
from campusflow.llm.question_templates import without_benchmark
from campusflow.llm.similar_lines import without_repeated_lines
from campusflow.llm.similar_sets import similar_groups
from campusflow.llm.token_ids import decode, encode
from campusflow.workspace import Workspace


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with numbers for column names, which clash with none that an operator adds, and the name of the text."""
    names = [f"column{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat themselves or that a rule learned from `labels` rejects; short ones may stay."""
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, text = _numbered(docs)
    return judge(plain, rules, text).where(f"rule IS NULL AND NOT ({REPETITIVE})").select(*plain.columns).toDF(*docs.columns)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of several equal or similar lines."""
    return without_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with similar 5-word shingles."""
    groups = similar_groups(docs.select("doc_id", "text"), length=5, percent=80)
    later = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of `benchmark`."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by token ids; `intact` says that they decode to the same text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, text = _numbered(docs)
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    encoded = encode(plain.withColumn("digest", digest), tokenizer_file, text).withColumn("ids", F.col("token_ids"))
    decoded = decode(encoded, tokenizer_file, text).withColumn("intact", F.sha2(text, 256) == F.col("digest"))
    own = [(c, name) for c, name in zip(plain.columns, docs.columns) if name not in ("text", "n_tokens", "token_ids", "intact")]
    return decoded.select(*(F.col(c).alias(name) for c, name in own), "n_tokens", F.col("ids").alias("token_ids"), "intact")


STAGES = [
    ("quality rules", reject_by_rules),
    ("line dedup", drop_similar_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    workspace, docs = Workspace(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.write(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
