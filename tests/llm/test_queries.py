"""Columns and whole-table promises of the corpus queries on the smallest tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_packed_documents_cover_all_tokens(spark, folder):
    rows = queries.packed_documents(spark, folder).collect()
    assert set(rows[0].asDict()) == {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"}
    digests = {r.doc_id: r.n_tokens for r in queries.token_digests(spark, folder).collect()}
    totals = {}
    for r in rows:
        totals[r.doc_id] = totals.get(r.doc_id, 0) + r.length
    assert totals == {i: n + 1 for i, n in digests.items()}
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert all(r.ids_crc32 == end for r in rows if r.length == 1 and totals[r.doc_id] == 1)
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 1024 and len(used) <= 1.02 * sum(used.values()) / 1024 + 1


def test_infilling_texts_are_restored(spark, folder):
    found = queries.infilling_texts(spark, folder)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    docs = queries.table(spark, folder, "documents").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    joined = found.join(docs, "doc_id")
    assert joined.count() == docs.count() == joined.where("restored_sha256 = own").count()


def test_hard_negatives_match_all_scores(spark, folder):
    rows = queries.table(spark, folder, "embeddings").where("label IS NOT NULL AND embedding IS NOT NULL").toPandas()
    ids = rows.vec_id.to_numpy()
    scores = np.floor(256 * np.stack(rows.embedding).astype(float)).astype(int)
    label = np.where(ids % 7 == 0, (rows.label.to_numpy() + 1) % 10, rows.label.to_numpy())
    expected = []
    for a in np.flatnonzero(ids % 50 == 0):
        s = scores @ scores[a]
        order = np.lexsort((ids, -s))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            hard = [i for i in order if label[i] != label[a] and 50 * s[p] <= 100 * s[i] <= 95 * s[p]][:3]
            expected += [(ids[a], ids[p], k, ids[i], s[p], s[i]) for k, i in enumerate(hard, 1)]
    assert sorted(map(tuple, queries.hard_negatives(spark, folder).collect())) == sorted(expected)


def test_quality_scores_name_the_held_out(spark, folder):
    for r in queries.quality_scores(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
