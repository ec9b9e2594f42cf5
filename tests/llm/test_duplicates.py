import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.repeated_bytes import remove_repeated_bytes
from campusflow.llm.shared_passages import remove_shared_passages
from campusflow.llm.similar_lines import common_shingles, repeated_lines, similar_lines, without_repeated_lines
from campusflow.llm.similar_sets import similar_groups
from campusflow.llm.words import chunks
from campusflow.workspace import Workspace

from .texts import SCHEMA, corpus, frame, words


@pytest.fixture(scope="module")
def rows():
    return corpus()


def test_shared_passages_match_plain_search(spark, rows):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, text, *_ in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r[0]: tuple(r[1:]) for r in remove_shared_passages(frame(spark, rows)).collect()}
    assert found == expected
    assert sum(n for _, n, _ in found.values()) > 100


def test_repeated_bytes_match_plain_search(spark, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(frame(spark, rows)).collect()}
    assert found == expected


def test_similar_groups_match_all_pairs(spark, rows):
    low = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(low))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_a_chain_of_similar_texts_is_one_group(spark):
    base = [f"w{k}" for k in range(200)]
    chain = [base[:]]
    for step in range(6):
        base[30 * step] = f"new{step}"
        base[30 * step + 15] = f"other{step}"
        chain.append(base[:])
    found = similar_groups(frame(spark, [(i, " ".join(t), 0, "") for i, t in enumerate(chain)]))
    assert {r.component_id for r in found.collect()} == {0}


def test_similar_lines_keep_the_first(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank while all of the other animals were watching it from afar today"
    rows = [(3, f"{line}\nsomething else entirely\n\nshort", 0, ""), (1, f"title\n{line.replace('today', 'now')}", 0, ""), (2, "short", 0, ""), (4, None, 0, ""), (5, "", 0, ""), (None, line, 0, "")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.removed_lines) for r in repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: (2, 0, []), 2: (1, 0, []), 3: (3, 2, [0, 3]), 4: (0, 0, []), 5: (0, 0, []), None: (1, 0, [])}
    left = without_repeated_lines(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "row", "n_words"]
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[1][1], 2: "short", 3: "something else entirely\n", 4: None, 5: "", None: line}


def test_lines_that_only_begin_alike_are_kept(spark):
    lines = ["https://example.org/a/first-page", "https://example.org/b/other", "今天天气很好我们去公园散步", "今天天气很好我们在家里看书学习", "Andththwhwh.", "Andththwhes.", "ab", "ac"]
    found = repeated_lines(frame(spark, [(1, "\n".join(lines), 0, ""), (2, "ab", 0, "")])).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [0]}


def test_twins_among_many_half_similar_lines_are_found(spark):
    pick = random.Random(2)
    letters = lambda n: "".join(pick.choices("abcdefghij klmnop", k=n))
    base, rows = letters(300), []
    for i in range(60):
        at = pick.randrange(270)
        line = base[:at] + letters(20) + base[at + 20 :]
        rows.append((i, f"{line}\n{line}!", 0, ""))
    classes = similar_lines(frame(spark, rows)).groupBy("doc").agg(F.count_distinct("line_class").alias("n")).collect()
    assert [r.doc for r in classes if r.n > 1] == []


def test_common_shingles_match_sets_of_characters():
    pick = random.Random(5)
    lines = ["", "a", "ab", "ab", "今天天气很好我们去公园散步", "今天天气很好我们去公园", "😀é" * 9] + ["".join(pick.choices("abé今", k=pick.randrange(3000))) for _ in range(25)]
    sets = [{t[k : k + 8] for k in range(max(1, len(t) - 7))} - {""} for t in lines]
    _, chunk = next(chunks(iter([pa.record_batch({"line": lines})]), "line", 1 << 62))
    common, sizes = common_shingles(chunk, 5)
    assert sizes.tolist() == [len(s) for s in sets]
    assert common.tolist() == [[len(a & b) for b in sets[5:]] for a in sets[:5]]
    assert common_shingles(chunk, 20)[0].tolist() == [[len(a & b) for b in sets[20:]] for a in sets[:20]]


def test_components_of_paths_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark)).collect()
    assert Counter(r.component for r in found) == {0: 41, 100: 30, 200: 3}
    assert len({r.node for r in found}) == len(found)


@pytest.mark.parametrize("operator", [remove_shared_passages, remove_repeated_bytes, similar_groups, repeated_lines])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
