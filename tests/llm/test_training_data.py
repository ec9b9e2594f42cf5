"""Packing, fill-in-the-middle and hard negatives against plain versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import fill_in_middle as infilling
from campusflow.llm import hard_negatives as mining
from campusflow.llm.sequence_packing import OpenSequences, cut, pack, sequences
from campusflow.llm.words import Chunk

from .texts import SCHEMA, corpus, frame

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


# packing
def test_best_fit_takes_the_fullest_sequence_that_has_room():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 5, 6, 5, 2)] == [(2, 0), (3, 0), (4, 0), (3, 5), (4, 6)]  # 2 was closed for 4, else it would take the last piece


def encoded(spark, lengths):
    rows = [(i, None if n is None else np.arange(n, dtype="<u4").tobytes(), "own") for i, n in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, token_ids binary, size string").repartition(3)


def test_pieces_and_places_have_no_gaps(spark):
    pick = random.Random(3)
    lengths = [pick.choice((0, 1, 15, 16, 17, 31, 32, 33, pick.randrange(200))) for _ in range(400)] + [None, 5000]
    placed = pack(cut(encoded(spark, lengths), 16, end_id=2), length=16, most=50, run=300)
    rows = placed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.size))
    for i, n in enumerate(lengths):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in pieces) == np.append(np.arange(n or 0), 2).astype("<u4").tobytes()
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == [sum(p.size for p in pieces[:k]) for k in range(len(pieces))]
        assert len(pieces) == -(-((n or 0) + 1) // 16)
    for parts in by_sequence.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 16
    made = {r.sequence_id: r for r in sequences(placed).collect()}
    assert len(made) == len(by_sequence)
    some = made[by_doc[401][5].sequence_id]
    assert len(some.token_ids) == 4 * sum(d["size"] for d in some.documents)
    assert by_doc[401][5].doc_id in {d["key"] for d in some.documents}


def test_few_sequences_are_needed(spark):
    pick = random.Random(4)
    lengths = [min(int(pick.lognormvariate(3, 1)), 900) for _ in range(3000)]
    found = pack(cut(encoded(spark, lengths), 128)).agg(F.count_distinct("sequence_id"), F.sum("size")).first()
    assert found[0] <= 1.01 * found[1] / 128 + 1


def test_packing_nothing(spark):
    assert pack(cut(encoded(spark, [0, None]))).count() == 0
    assert pack(cut(encoded(spark, []).where("false"), end_id=2)).count() == 0


# fill-in-the-middle
def plainly_rearranged(key, text):
    units = UNIT.findall(text)
    draw = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, two, form, order = (int(draw[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or form % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infilling_matches_plain_cuts(spark):
    rows = corpus(seed=9, size=150)
    odd = ["a<P>b c", "<S>", "  lead and trail \n", "x" * 20000, "é" * 9000 + " 字 " * 3000, " " * 9000, "ab " * 9000, "   x"]
    rows += [(1000 + k, t, 0, "") for k, t in enumerate(odd * 6)]
    made = infilling.fill_in_middle(frame(spark, rows)).withColumn("back", infilling.restored())
    assert made.columns == ["doc_id", "row", "n_words", "n_units", "form", "prefix_chars", "middle_chars", "output", "back"]
    found = {r.doc_id: r for r in made.collect()}
    for i, text, *_ in rows:
        r = found[i]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly_rearranged(i, text or ""), i
        assert r.back == (text or "")
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_shared_passages_give_shared_chunks():
    pick = random.Random(1)
    prose = lambda n: "".join(pick.choices("abcdefghij ", k=n)).encode()
    shared = prose(20000)
    texts = [prose(777) + shared, prose(1234) + shared + prose(50)]
    whole = b"".join(texts)
    chunk = Chunk(np.frombuffer(whole, np.uint8), np.array([0, len(texts[0]), len(whole)]))
    starts = infilling.chunk_starts(chunk).tolist()
    contents = [whole[a:b] for a, b in zip(starts, starts[1:])]
    assert b"".join(contents) == whole and max(map(len, contents)) <= infilling.LONGEST
    assert len(contents) - len(set(contents)) > 30


def test_odd_rows_are_rearranged_like_others(spark):
    rows = [(None, "one two three", 0, ""), (3, "a b c d", 0, ""), (3, "a b c d", 0, ""), (4, None, 0, "")]
    found = infilling.fill_in_middle(frame(spark, rows)).collect()
    assert sorted(r.n_units for r in found) == [0, 3, 4, 4]
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


# hard negatives
def plainly_mined(rows, every):
    out = []
    usable = [(k, label, np.array(v)) for k, v, label in rows if None not in (k, label, v) and None not in v]
    for k, label, v in usable:
        if k % every:
            continue
        scored = sorted((-int(v @ w), other, of) for other, of, w in usable if other != k)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [(n, other) for n, other, of in scored if of != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(k, positive, rank, other, -p, -n) for rank, (n, other) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [3, 250, 30_000_000])
def test_mined_negatives_match_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "ROWS", 100)
    monkeypatch.setattr(mining, "ANCHORS", 16)
    pick = np.random.default_rng(scale)
    centres = pick.normal(size=(6, 20))
    rows = []
    for k in range(500):
        group = int(pick.integers(6))
        v = np.floor(scale * (centres[group] + pick.normal(size=20)) / 5).astype(int).tolist()
        rows.append((k, v, group if k % 7 else (group + 1) % 6))
    rows += [(600, rows[0][1], rows[0][2]), (610, None, 1), (620, [0] * 20, 2), (630, rows[0][1], None), (None, rows[0][1], 1), (640, [1, None], 1), (650, rows[20][1], 99)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int")
    found = mining.mine_hard_negatives(table.union(table.limit(50)), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plainly_mined(rows, 10)
    assert len(found) > 100


def test_mining_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert mining.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
