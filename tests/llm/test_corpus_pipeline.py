"""The pipeline's stages on documents whose columns are named like the operators' own."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from .texts import corpus

CLASHING = ["n_words", "rule", "kept", "digest", "ids", "_digest", "column1"]


def clashing(spark):
    docs = spark.createDataFrame([(i, t) for i, t, *_ in corpus(size=20)], "doc_id long, text string")
    return docs.select("doc_id", *(F.concat(F.lit(f"own {c} "), "doc_id").alias(c) for c in CLASHING), "text")


def folder(spark, scratch):
    # Labels and a benchmark item made up for the test.
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "how many apples does Tom have if he buys 3 more of them today")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clashing(spark).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def own_columns(rows):
    return all(r[c] == f"own {c} {r.doc_id}" for r in rows for c in CLASHING)


def test_stages_return_the_columns_of_documents(spark, scratch):
    source, docs = folder(spark, scratch), clashing(spark)
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, source)
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert rows and own_columns(rows), name


def test_a_whole_run_ends_in_token_ids(spark, scratch):
    rows = pipeline.run(spark, folder(spark, scratch)).collect()
    assert rows and own_columns(rows)
    assert all(r.intact is not False and len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert "text" not in rows[0].asDict()
