import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm.archives import arc_records, convert_arc, warc_records
from campusflow.llm.question_templates import benchmark_matches
from campusflow.llm.sharding import assign_shards, deal_slots
from campusflow.llm.token_ids import FRAGMENT_BYTES, coder_of, decode, encode
from campusflow.llm.words import Chunk
from campusflow.workspace import Workspace

from .texts import SCHEMA, corpus, frame


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_are_those_of_the_whole_text(spark, tokenizer_file):
    from tokenizers import Tokenizer

    pick = random.Random(2)
    parts = ["a", "'s", "'re", "'", " ", "  ", "\n", "\t", "é", "×", "hj", "qx", "AB", "12", "!", "<|endoftext|>", "　", "字", "\u0085", "\xa0", ".", "the"]
    rows = corpus() + [(1000 + i, "".join(pick.choices(parts, k=pick.randint(0, 12))), 0, "") for i in range(3000)]
    library = Tokenizer.from_file(tokenizer_file)
    encoded = encode(frame(spark, rows), tokenizer_file)
    found = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    assert {r.doc_id: r.text for r in decode(encoded, tokenizer_file).collect()} == {i: t or "" for i, t, *_ in rows}
    assert encode(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0


def test_long_texts_are_cut_into_few_fragments(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    pick = random.Random(4)
    parts = ["the", " word", " x", "'re", " ", "\n", "é", "字", " 12", ".", "<|endoftext|>", "qxjz", " Other"]
    texts = ["".join(pick.choices(parts, k=k)) for k in (0, 3000, 1, 0, 5000)]
    held = [t.encode() for t in texts]
    coder, calls = coder_of(open(tokenizer_file, encoding="utf-8").read()), []
    plain = coder.fragment_ids
    monkeypatch.setattr(coder, "fragment_ids", lambda fragment: calls.append(fragment) or plain(fragment))
    found = coder.encode(Chunk(np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])))
    library = Tokenizer.from_file(tokenizer_file)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert b"".join(calls) == b"".join(held)
    assert 10 < len(calls) <= sum(map(len, held)) / FRAGMENT_BYTES + len(texts)


def arc(version, records):
    """A made-up archive."""
    fields = {1: "", 2: "200 - - 0 f "}[version]
    about = f"{version} 0 test\nURL ...\n".encode()
    out = [b"filedesc://x 0.0.0.0 20200101000000 text/plain %d\n" % len(about), about, b"\n"]
    for url, body in records:
        out += [f"{url} 192.0.2.1 20200102030405 text/html {fields}{len(body)}\n".encode(), body, b"\n"]
    return b"".join(out)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_lengths_are_followed(version):
    bodies = [b"", b"http://a 192.0.2.1 20200102030405 text/html 3\nabc", b"\n\n", b"x" * 50]
    found = list(arc_records(arc(version, [("http://with space/", b) for b in bodies])))
    assert [b for _, _, b in found] == bodies
    assert {f["url"] for _, f, _ in found} == {"http://with space/"}
    assert [b for _, _, b in arc_records(b"no header\n" + arc(version, [("http://a", b"abc")])[:-2])] == [b"ab"]


def test_archives_round_trip_and_revisits(spark, scratch):
    page = lambda n, body: (f"http://a/{n}", f"HTTP/1.0 200 OK\r\nX-Number: {n}\r\n\r\n".encode() + body)
    payloads = {1: b"same", 2: b"same", 3: b"WARC/1.0\r\n\r\n\xff\x00", 4: b"", 5: b"same", 6: b"", 7: b"other"}
    files = [("one", bytearray(arc(1, [page(n, payloads[n]) for n in (5, 1, 4)]))), ("two", bytearray(arc(2, [page(n, payloads[n]) for n in (2, 3, 6, 7)] + [("dns:a", b"a IN A")]))), ("none", None)]
    number = F.regexp_extract(F.col("head").cast("string"), r"X-Number: (\d+)", 1).try_cast("int")
    folder = f"{scratch}/warc"
    rows = convert_arc(spark.createDataFrame(files, "path string, content binary"), folder, number).withColumn("n", number).collect()
    names = {r.record_id: r.n for r in rows}
    assert {r.n: (r.record_type, names.get(r.refers_to_id)) for r in rows} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("revisit", 6), 6: ("response", None), 7: ("response", None), None: ("resource", None),
    }
    for r in rows:
        whole = payloads.get(r.n, b"a IN A")
        assert r.payload_bytes == len(whole) and r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
        assert bytes(r.payload) == (b"" if r.record_type == "revisit" else whole)
        assert r.date == "2020-01-02T03:04:05Z"
    parts = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]
    assert sum(len(list(warc_records(gzip.open(f)))) for f in parts) == 8


def test_archives_are_parsed_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    files = spark.createDataFrame([("one", bytearray(arc(1, [("http://a", b"x"), ("http://b", b"x")])))], "path string, content binary")
    assert convert_arc(files.mapInArrow(counted, files.schema), f"{scratch}/warc", F.col("url")).count() == 2
    assert read.value == 1


def test_shards_are_even_and_gapless(spark):
    rows = corpus(size=300)
    placed, slot_map = assign_shards(frame(spark, rows), 5)
    found = placed.collect()
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    for shard in range(5):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    grown, next_map = assign_shards(frame(spark, rows), 6, before=slot_map)
    assert {r.version for r in next_map.select("version").distinct().collect()} == {2}
    before = {r.doc_id: r.shard for r in found}
    assert sum(before[r.doc_id] != r.shard for r in grown.collect()) < len(rows) / 2
    assert assign_shards(spark.createDataFrame([], SCHEMA), 5)[0].count() == 0


def test_rebalancing_moves_little():
    sizes = {s: 1 + s % 7 for s in range(1000)}
    old = deal_slots(sizes, 10, 1000)
    new = deal_slots(sizes, 11, 1000, old)
    loads = [sum(sizes[s] for s in range(1000) if new[s] == i) for i in range(11)]
    assert max(loads) - min(loads) <= 7
    assert sum(a != b for a, b in zip(old, new)) < 150


def test_questions_with_other_values_are_found_if_consistent(spark):
    item = "So Alice has 12 apples and Bob has 3 apples. How many apples does Alice have more than Bob after 5 days?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    other = item.replace("Alice", "Carol").replace("Bob", "David").replace("12", "17")
    rows = [(1, f"Before. {item} After."), (2, other), (3, other.replace("does Carol", "does Erik")), (4, None), (5, ""), (None, item), (6, "So Alice has 12 apples.")]
    found = benchmark_matches(frame(spark, [(*r, 0, "") for r in rows]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_changed > 0) for r in found} == {(1, 1, False), (2, 1, True)}


def test_benchmark_items_are_found_with_other_names_at_the_beginning(spark):
    # Questions made up for the test.
    short = "Tom has 5 apples. Tom buys 3 more. How many apples does he have?"
    long = "Tom has 5 apples in a bag. Jerry takes 2 of them home. Tom buys 3 more at the shop. How many apples does Tom have now?"
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    rows = [(1, short.replace("Tom", "Anna")), (2, long.replace("Tom", "Anna").replace("Jerry", "Maria"))]
    found = benchmark_matches(frame(spark, [(*r, 0, "") for r in rows]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_benchmark_items_are_found_when_numbers_coincide_or_part(spark):
    # Questions made up for the test.
    letters = "James writes a {}-page letter to {} different friends twice a week. How many pages does he write a year?"
    pens = "There are {} red pens and {} blue pens in the old wooden box on the desk of the teacher. How many pens are there?"
    benchmark = spark.createDataFrame([(1, letters.format(3, 2)), (2, pens.format(4, 4))], "item_id long, text string")
    found = benchmark_matches(frame(spark, [(1, letters.format(4, 4), 0, ""), (2, pens.format(6, 5), 0, "")]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_spelled_out_numbers_may_change(spark):
    # Questions made up for the test.
    item = "Anna has two apples and five pears in her basket. She walks for 1 hour. How many pieces of fruit does Anna carry home?"
    other = "Anna has four apples and twenty-nine pears in her basket. She walks for three hours. How many pieces of fruit does Anna carry home?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_matches(frame(spark, [(5, other, 0, ""), (6, "Anna has two apples.", 0, "")]), benchmark).collect()] == [5]
