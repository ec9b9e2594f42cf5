"""Keeps one of several nearly equal lines of a corpus.

A line's set has the SHINGLE characters from each of its characters on, and a
shorter line as a whole. Its MinHash signature has the smallest hash in each of
BINS equal parts of the range of hashes. A band is ROWS neighbouring values, and lines
that share a band are candidates. Two lines with four fifths of their shingles in
common miss each other in about one of a hundred cases, more alike ones hardly ever.
Candidates are then compared by the exact Jaccard similarity of their shingle
sets, and union-find over the links gives the groups.

Equal lines count once until the end, so a line that a third of all documents
have costs no more than any other. In a band, all lines are first compared with
its most frequent one, the head. If some end up in another group than the head, the
band's lines are also compared with each other. For this they are dealt to small packs, and two
packs meet in one row, which finds the common shingles of all their lines at once.

Joins, groups and union-find are SQL. Shingles are hashed and compared by numpy in Arrow
batches: SQL has one function call for each character of the corpus, which costs several times as much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.words import PLACE_CODES, Chunk, chunks, distinct, mix, run_hashes
from campusflow.workspace import Workspace

SHINGLE = 8
BINS = 16
ROWS = 3
SIMILARITY = 0.8

BANDS = [f"band{i}" for i in range(0, BINS, 2)]
#: Lines of a band that are packed together, on average.
PACK = 32
#: Different shingles of two packs that are compared at a time.
COLUMNS = 1 << 14
#: Bits of a shingle's hash beside the number of its line in a chunk.
BESIDE = np.uint64(44)
NONE = np.iinfo(np.uint64).max


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of every shingle; one of a line that is shorter is the whole line."""
    at = np.flatnonzero((chunk.data & 0xC0) != 0x80)  # where characters begin
    width = np.diff(np.append(at, len(chunk.data)))
    characters = chunk.data[at].astype(np.uint64)
    for k in range(1, 4):
        longer = np.flatnonzero(width > k)
        characters[longer] = characters[longer] << np.uint64(8) | chunk.data[at[longer] + k]
    counts = np.diff(np.searchsorted(at, chunk.offsets))
    line = np.repeat(np.arange(chunk.size), counts)
    first, found = run_hashes(characters, line, SHINGLE)
    lines, hashes = [line[first]], [found]
    brief = counts[line] < SHINGLE
    characters, line = characters[brief], line[brief]
    for n in range(1, SHINGLE):
        first, found = run_hashes(characters, line, n)
        whole = counts[line[first]] == n
        lines.append(line[first[whole]])
        hashes.append(mix(found[whole] + np.uint64(n)))
    return np.concatenate(lines), np.concatenate(hashes)


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each line in ascending order, with the line in front of the hash, and where each line's begin."""
    line, hashes = shingles(chunk)
    found = distinct(line.astype(np.uint64) << BESIDE | hashes >> (np.uint64(64) - BESIDE))
    return found, np.searchsorted(found >> BESIDE, np.arange(chunk.size + 1, dtype=np.uint64))


def with_bands(lines: DataFrame) -> DataFrame:
    """`id` and bands of each line; null where a line has no shingle for a band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in chunks(batches, "line"):
            line, hashes = shingles(chunk)
            least = np.full(chunk.size * BINS, NONE)
            np.minimum.at(least, line * BINS + (hashes >> np.uint64(60)).astype(np.int64), hashes)
            least, bands = least.reshape(-1, BINS), []
            for i in range(0, BINS, 2):
                values = least[:, [(i + k) % BINS for k in range(ROWS)]]
                band = mix((values * PLACE_CODES[i : i + ROWS]).sum(axis=1, dtype=np.uint64))
                bands.append(pa.array(band.view(np.int64), mask=(values == NONE).all(axis=1)))
            yield pa.RecordBatch.from_arrays([rows.column(0), *bands], names=["id", *BANDS])

    return lines.select("id", "line").mapInArrow(sign, ", ".join(f"{name} long" for name in ["id", *BANDS]))


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """`doc`, `line_no` from 0 and `line` of every line that has a visible character."""
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs of `id` and `other`, those whose lines are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in chunks(batches, "line"):
            _, other_chunk = next(chunks(iter([rows]), "other_line", 1 << 62))
            (a, a_first), (b, b_first) = shingle_sets(chunk), shingle_sets(other_chunk)
            both = np.sort(np.concatenate([a, b]))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> BESIDE).astype(np.int64), minlength=chunk.size)
            every = np.diff(a_first) + np.diff(b_first) - common
            yield rows.select(["id", "other"]).filter(pa.array(common >= similarity * every - 1e-9))

    others = texts.select(F.col("id").alias("other"), F.col("line").alias("other_line"))
    return pairs.join(texts, "id").join(others, "other").select("id", "other", "line", "other_line").mapInArrow(compare, "id long, other long")


def common_shingles(chunk: Chunk, split: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each line before `split` has in common with each one after it, and each line's own number."""
    found, first = shingle_sets(chunk)
    line, code = (found >> BESIDE).astype(np.int64), found & np.uint64((1 << int(BESIDE)) - 1)
    order = np.argsort(code)
    line, code = line[order], code[order]
    column = np.cumsum(np.concatenate([[0], code[1:] != code[:-1]])) if len(code) else np.zeros(0, int)
    common = np.zeros((split, chunk.size - split))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((chunk.size, COLUMNS), np.float32)
        holds[line[part], column[part] - start] = 1
        common += holds[:split] @ holds[split:].T
    return common, np.diff(first)


def _links_beside_heads(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """`id` and `other` of similar lines that share a divided band but are, so far, in different groups."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, others in zip(batch.column(0), batch.column(1)):
                lines = pa.RecordBatch.from_struct_array(pa.concat_arrays([mine.values, others.values]))
                _, chunk = next(chunks(iter([lines]), "line", 1 << 62))
                split = len(mine.values)
                common, sizes = common_shingles(chunk, split)
                ids, groups = (lines.column(k).to_numpy() for k in (0, 1))
                similar = common >= similarity * (sizes[:split, None] + sizes[split:] - common) - 1e-9
                a, b = np.nonzero(similar & (groups[:split, None] != groups[split:]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[split + b])], names=["id", "other"])

    divided = placed.where("`group` != head_group").groupBy("band").agg(F.max("lines").alias("lines"))
    crowd = placed.drop("lines").join(divided, "band").join(texts, "id")
    dealt = crowd.withColumn("pack", F.expr(f"pmod(xxhash64(id), (lines + {PACK - 1}) div {PACK})"))
    packs = dealt.groupBy("band", "pack").agg(F.collect_list(F.struct("id", "group", "line")).alias("lines"), F.min("group").alias("least"), F.max("group").alias("most"))
    others = packs.select("band", *(F.col(c).alias(f"other_{c}") for c in ("pack", "lines", "least", "most")))
    pairs = packs.join(others, "band").where("pack <= other_pack AND least(least, other_least) != greatest(most, other_most)")
    return pairs.select("lines", "other_lines").mapInArrow(meet, "id long, other long")


def similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, workspace: Workspace | None = None) -> DataFrame:
    """`doc`, `line_no`, `line_class` and `kept` of every line that has a visible character.

    The first line of a class, by document key and line number, is kept. Null
    and empty texts have no lines. Lines of a document with a null key are kept.
    """
    ws = workspace or Workspace(docs.sparkSession)
    lines = lines_of(docs, key, text)
    banded = with_bands(lines.where("doc IS NOT NULL").select(F.xxhash64("line").alias("id"), "line"))
    kinds = banded.groupBy("id").agg(F.count("*").alias("n"), *(F.min(name).alias(name) for name in BANDS))
    members = kinds.select("id", "n", F.explode(F.array_distinct(F.array_compact(F.array(*BANDS)))).alias("band"))
    of_band = Window.partitionBy("band")
    members = members.select("band", "id", F.max(F.struct("n", "id")).over(of_band)["id"].alias("head"), F.count("*").over(of_band).alias("lines"))
    members = ws.write(members.where("lines > 1"), "members")

    places = ws.write(lines.select("doc", "line_no", F.xxhash64("line").alias("id")), "places")
    wanted = members.select("id").distinct()
    one_place = places.where("doc IS NOT NULL").join(wanted, "id").groupBy("id").agg(F.min(F.struct("doc", "line_no")).alias("at")).select("id", "at.*")
    texts = ws.write(lines.withColumn("id", F.xxhash64("line")).join(one_place, ["doc", "line_no", "id"]).select("id", "line").dropDuplicates(["id"]), "texts")

    heads = members.where("id != head").select("id", F.col("head").alias("other")).distinct()
    links = ws.write(_similar(heads, texts, similarity), "head_links")
    near = connected_components(links, ws, "head_groups")
    placed = members.join(near.withColumnRenamed("node", "id"), "id", "left").join(near.select(F.col("node").alias("head"), F.col("component").alias("head_group")), "head", "left")
    placed = ws.write(placed.select("band", "id", "lines", F.coalesce("component", "id").alias("group"), F.coalesce("head_group", "head").alias("head_group")), "placed")
    links = links.union(_links_beside_heads(placed, texts, similarity))

    groups = connected_components(links, ws, "line_groups").withColumnRenamed("node", "id")
    first_places = places.where("doc IS NOT NULL").groupBy("id").agg(F.min(F.struct("doc", "line_no")).alias("at"))
    classes = ws.write(first_places.join(groups, "id", "left").withColumn("line_class", F.coalesce("component", "id")), "classes")
    firsts = classes.groupBy("line_class").agg(F.min("at").alias("at")).select("at.*", F.lit(True).alias("kept"))
    known = places.join(classes.select("id", "line_class"), "id", "left").join(firsts, ["doc", "line_no"], "left")
    return known.select("doc", "line_no", F.coalesce("line_class", "id").alias("line_class"), (F.col("kept").isNotNull() | F.col("doc").isNull()).alias("kept"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, workspace: Workspace | None = None) -> DataFrame:
    """Each document's key, `n_lines`, `n_removed` and `removed_lines`: the numbers, from 0, of lines that an earlier one stands for.

    Lines without a visible character aren't counted. Rows with the same key
    count as one document.
    """
    lines = similar_lines(docs, key, text, similarity, workspace).groupBy("doc").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_set(F.when(~F.col("kept"), F.col("line_no")))).alias("removed_lines"))
    every = docs.select(F.col(key).alias("own")).distinct()
    found = every.join(lines, F.col("own").eqNullSafe(F.col("doc")), "left").drop("doc").withColumnRenamed("own", "doc")
    none = F.array().cast("array<int>")
    return found.select(F.col("doc").alias(key), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), F.coalesce("removed_lines", none).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, workspace: Workspace | None = None) -> DataFrame:
    """The documents, with all columns, without the lines that an earlier one stands for.

    A document may be left with an empty text; null texts stay null.
    """
    gone = repeated_lines(docs, key, text, similarity, workspace).where("n_removed > 0").select(F.col(key).alias("_doc"), "removed_lines")
    both = docs.join(gone.withColumnRenamed("removed_lines", "_gone"), F.col(key) == F.col("_doc"), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return both.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)).select(*docs.columns)
