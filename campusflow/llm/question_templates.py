"""Finds benchmark items in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers (digits or words), names and units become placeholders of
their type, and a run of one type becomes one. A capitalised word that begins a
sentence may be a name or not, so each text has two templates, one for either
reading, and a passage may be found by any of them. Windows of template words are
hash-joined between benchmark and documents. Windows that keep their distance
line up to one passage, and the passage counts if its names are consistent:
wherever the item has one name, the document must have one name too, and the
other way round. Numbers and units are free, as small ones often coincide.

Only windows that may be in the benchmark leave the scan of the documents. A
bit field of fixed size tells which; a large benchmark lets more windows pass,
and the join sorts them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import Chunk, chunks, mix, run_hashes

WINDOW = 5
#: Windows with fewer literal words say too little.
LITERALS = 3
#: A passage needs this share of the item's windows, or ENOUGH of them (13 words in a row).
SHARE = 0.8
ENOUGH = 9
FILTER_BITS = 1 << 20

UNITS = """
    km m cm mm miles mile yards feet ft inches kg g mg pounds lb ounces tons litres liters ml gallons
    seconds minutes hours days weeks months years dollars euros cents percent degrees mph kmh watts volts
    foot inch pound ounce ton litre liter gallon second minute hour day week month year dollar euro cent degree
""".split()

NUMBER_WORDS = """
    one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

#: Words that begin sentences and are no names.
OPENERS = """
    a an the this that these those there it its if so then when while after before since because although though
    and but or in on at to from for of by with during as each every all both some most many one two three
    how what which who whose where why is are was were do does did can could will would should has have had
    find calculate determine compute given suppose assume let solve
""".split()

_byte = np.arange(256)
#: Everything else in ASCII parts words.
WORD_BYTE = (_byte >= 128) | (_byte >= 48) & (_byte <= 57) | ((_byte | 32) >= 97) & ((_byte | 32) <= 122)
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".?!:\n")] = True
NUMBER, NAME, UNIT = (np.uint64(0x5D1F00D5 * k) for k in (1, 2, 3))
#: The lowest bit of a slot's value tells names from numbers and units; the next one is always set.
IS_NAME, IS_SLOT = np.uint64(1), np.uint64(2)


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(Chunk(data, np.array([0, len(data)])).words().hashes)


def templates(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, template hash and value (0 for a literal word) of each template word of a chunk.

    In the second template, capitalised words that begin a sentence are names.
    """
    data = np.where(WORD_BYTE[chunk.data], chunk.data, 32).astype(np.uint8)
    if len(data) > 1:  # À to Þ count as à to þ, as A-Z do as a-z
        data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 32
    words = Chunk(data, chunk.offsets).words(lower=True)
    row, hashes = words.row, words.hashes
    if not len(row):
        return [(row, hashes, hashes)] * 2
    first = chunk.data[words.starts]
    number = (first >= 48) & (first <= 57) | np.isin(hashes, _hashes(NUMBER_WORDS))
    same_text = np.concatenate([[False], row[1:] == row[:-1]])
    after_end = np.concatenate([[True], SENTENCE_END[chunk.data[np.minimum(words.ends[:-1], len(chunk.data) - 1)]]])
    before_own = SENTENCE_END[chunk.data[np.maximum(words.starts - 1, 0)]]
    second = np.where(words.ends - words.starts > 1, data[np.minimum(words.starts + 1, len(data) - 1)], 0)
    capital = (first >= 65) & (first <= 90) & (second >= 97)
    inside = same_text & ~after_end & ~before_own
    unit = np.isin(hashes, _hashes(UNITS)) & same_text & np.concatenate([[False], number[:-1]])
    names = capital & inside, capital & (inside | ~np.isin(hashes, _hashes(OPENERS)))
    return [_with_slots(row, hashes, np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))) for name in names]


def _with_slots(row: np.ndarray, hashes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Puts one placeholder for each run of words of one kind; 0 is that of literal words."""
    run_start = np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == 0) | (row[1:] != row[:-1])])
    begins = np.flatnonzero(run_start)
    place = np.arange(len(row)) - begins[np.cumsum(run_start) - 1]
    values = np.add.reduceat(hashes * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), begins)
    return row[begins], np.where(kind > 0, kind, hashes)[begins], np.where(kind[begins] > 0, (mix(values) | IS_SLOT) & ~IS_NAME | (kind[begins] == NAME), np.uint64(0))


def template_windows(texts: DataFrame, key: str, text: str, window: int = WINDOW, wanted: np.ndarray | None = None) -> DataFrame:
    """`key`, `reading` (which template), `place`, `template` and slot `values` of the template windows of each text, and its number of windows.

    A text shorter than a window has none. `wanted` marks by the hash modulo its
    length which windows to return.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        for rows, chunk in chunks(batches, "text"):
            for reading, (row, hashes, values) in enumerate(templates(chunk)):
                at, found = run_hashes(hashes, row, window)
                found = found ^ np.uint64(reading)
                literals = sum((values[at + k] == 0).astype(np.int8) for k in range(window))
                good = literals >= min(LITERALS, window)
                at, found = at[good], found[good]
                total = np.bincount(row[at], minlength=chunk.size)
                if wanted is not None:
                    passed = wanted[found % np.uint64(len(wanted))]
                    at, found = at[passed], found[passed]
                slots = np.stack([values[at + k] for k in range(window)], 1).view(np.int64) if len(at) else np.zeros((0, window), np.int64)
                place = at - np.searchsorted(row, row[at])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row[at])), pa.array(np.full(len(at), reading), pa.int32()), pa.array(place, pa.int64()), pa.array(found.view(np.int64)), pa.array(list(slots), pa.list_(pa.int64())), pa.array(total[row[at]], pa.int64())],
                    names=["key", "reading", "place", "template", "values", "windows"],
                )

    kind = texts.schema[key].dataType.simpleString()
    plain = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col(key).isNotNull())
    return plain.mapInArrow(run, f"key {kind}, reading int, place long, template long, values array<long>, windows long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", window: int = WINDOW, share: float = SHARE, enough: int = ENOUGH) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    `n_windows` is the number of the item's template windows in the document's
    best passage, `n_changed` how many of its slots have another value there.
    Null and empty texts, texts shorter than a window and rows with a null key
    match nothing; documents that share a key count as one.
    """
    items = template_windows(benchmark, item, text, window)
    bits = items.select(F.pmod("template", F.lit(FILTER_BITS)).alias("bit")).distinct()
    wanted = np.zeros(FILTER_BITS, bool)
    # The remainder of the hash as an unsigned number is the same, as FILTER_BITS is a power of two.
    wanted[bits.toPandas()["bit"].to_numpy(np.int64)] = True

    asked = items.select(F.col("key").alias(item), "reading", F.col("place").alias("item_place"), "template", F.col("values").alias("item_values"), F.col("windows").alias("item_windows"))
    found = template_windows(docs, key, text, window, wanted).select(F.col("key").alias(key), "reading", "place", "template", "values").join(asked, ["template", "reading"])
    slots = F.filter(F.arrays_zip("item_values", "values"), lambda s: s["item_values"] != 0)
    passages = found.withColumn("slots", slots).groupBy(key, item, "reading", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.count_distinct("item_place").alias("n_windows"), F.max("item_windows").alias("of"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    names = F.filter("slots", lambda s: s["item_values"].bitwiseAND(F.lit(int(IS_NAME))) == 1)
    different = lambda side: F.size(F.array_distinct(F.transform(names, lambda s: s[side])))
    consistent = (different("item_values") == F.size(names)) & (different("values") == F.size(names))
    passages = passages.where(consistent & (F.col("n_windows") >= F.least(F.ceil(share * F.col("of")), F.lit(enough))))
    changed = F.size(F.filter("slots", lambda s: s["item_values"] != s["values"]))
    best = passages.groupBy(key, item).agg(F.max(F.struct("n_windows", (-changed).alias("unchanged"))).alias("best"))
    return best.select(key, item, F.col("best.n_windows").alias("n_windows"), (-F.col("best.unchanged")).alias("n_changed"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all columns."""
    return docs.join(benchmark_matches(docs, benchmark, key, item, text).select(key).distinct(), key, "left_anti").select(*docs.columns)
