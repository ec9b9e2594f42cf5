"""Rearranges texts for fill-in-the-middle training.

A text's units are words with the white space before them, and white space at
its end. The text is cut after two drawn numbers of units, and the middle part
moves to the end, behind marks.

Finding a cut means counting units, which takes most of the work. Texts are
therefore split into chunks where a rolling hash of their last bytes says so: equal
passages give equal chunks, wherever they stand. What a chunk adds to the count
depends on its content and on whether a word runs on over its ends, so a summary
of both is made once and found again by the content itself. Added up, the
summaries tell the chunk of each cut, and only that one is searched.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from campusflow.llm.words import BYTE_CODES, SPACE, Chunk, chunks, runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of texts, in hundredths: rearranged ones, and those of them whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 50, 80

#: A chunk ends, on average, at one of this many places (a power of two) ...
AVERAGE = 256
#: ... but not within so many bytes of another such place, and after so many at the latest.
SHORTEST, LONGEST = 32, 4096
#: Bytes of chunks that a task remembers at most.
REMEMBERED = 16_000_000

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def chunk_starts(texts: Chunk) -> np.ndarray:
    """Where chunks begin, and the end of the last: the texts' own limits and places that the 16 bytes before them choose."""
    rolled, factor = BYTE_CODES[texts.data].astype(np.uint32), 0x2C1B3C6D
    for width in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[width:] += rolled[:-width] * np.uint32(pow(factor, width, 1 << 32))
        rolled = longer
    at = np.flatnonzero(rolled * np.uint32(0x9E3779B1) >> np.uint32(7) < (1 << 25) // AVERAGE) + 1
    at = at[np.diff(at, prepend=-SHORTEST) >= SHORTEST]
    starts = np.unique(np.concatenate([at[at < len(texts.data)], texts.offsets]))
    parts = -(-np.diff(starts) // LONGEST)
    return np.append(np.repeat(starts[:-1], parts) + LONGEST * runs(np.zeros(len(parts), np.int64), parts), starts[-1])


class Summaries:
    """Characters, words, and whether a word reaches the begin and the end, of every chunk seen."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.held = 0

    def of(self, content: bytes) -> tuple[int, int, bool, bool]:
        if (found := self.known.get(content)) is None:
            self.held += len(content)
            if self.held > REMEMBERED:
                self.known, self.held = {}, len(content)
            found = len(content.translate(None, CONTINUED)), len(content.split()), not SPACE[content[0]], not SPACE[content[-1]]
            self.known[content] = found
        return found


class Units:
    """Counts the units of several texts and finds where they end."""

    def __init__(self, texts: Chunk, summaries: Summaries):
        self.data = texts.data.tobytes()
        self.starts = chunk_starts(texts) if self.data else np.zeros(1, np.int64)
        bounds = self.starts.tolist()
        found = np.array([summaries.of(self.data[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64).reshape(-1, 4)
        chars, words, begins_in_word, ends_in_word = found.T
        self.first = np.searchsorted(self.starts, texts.offsets)  # chunk of each text, and the end
        goes_on = np.zeros(len(found), bool)
        goes_on[:-1] = (ends_in_word[:-1] & begins_in_word[1:]).astype(bool)
        goes_on[self.first[1:][self.first[1:] > 0] - 1] = False
        self.ended = np.concatenate([[0], np.cumsum(words - goes_on)])  # words that end before each chunk
        self.chars = np.concatenate([[0], np.cumsum(chars)])
        self.words = np.diff(self.ended[self.first])
        filled = np.diff(texts.offsets) > 0
        self.counts = self.words + (filled & SPACE[texts.data[np.maximum(texts.offsets[1:] - 1, 0)]] if self.data else 0)

    def end(self, text: int, units: int) -> tuple[int, int]:
        """Byte, in all the texts, and characters of the text before the end of its first units."""
        begin, end = self.first[text], self.first[text + 1]
        if not units:
            return int(self.starts[begin]), 0
        if units > self.words[text]:
            return int(self.starts[end]), int(self.chars[end] - self.chars[begin])
        wanted = self.ended[begin] + units
        chunk = int(np.searchsorted(self.ended, wanted)) - 1
        content = self.data[self.starts[chunk] : self.starts[chunk + 1]]
        for _, word in zip(range(wanted - self.ended[chunk]), WORD.finditer(content)):
            stop = word.end()
        return int(self.starts[chunk]) + stop, int(self.chars[chunk] - self.chars[begin]) + len(content[:stop].translate(None, CONTINUED))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Replaces the text by `output` and adds `n_units`, `form`, `prefix_chars` and `middle_chars`.

    The form is `psm` (prefix, suffix, middle, each behind its mark), `spm`
    (suffix first), or `plain`: unchanged, as are empty texts and those that
    contain a mark. A null text counts as empty. Cuts and form are drawn from a
    hash of the seed and the key; a null key draws like an empty one. Every row
    counts, also repeated ones. The document's columns named like the added ones
    are replaced.
    """
    own = [c for c in docs.columns if c not in COLUMNS and c != text]
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    asked = docs.select(*own, F.col(text).alias("output"), drawn.alias("form"))
    types = {"n_units": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "output": StringType()}
    schema = StructType([*(f for f in asked.schema.fields if f.name in own), *(StructField(n, t) for n, t in types.items())])
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(units: Units, number: int, whole: bytes, begin: int, draw: str) -> tuple:
        n = int(units.counts[number])
        one, two, form, order = (int(draw[i : i + 8], 16) for i in (0, 8, 16, 24))
        if not whole or form % 100 >= rearranged or any(m in whole for m in (prefix_mark, suffix_mark, middle_mark)):
            return n, "plain", None, None, whole
        (a, before), (b, until) = (units.end(number, k) for k in sorted((one % (n + 1), two % (n + 1))))
        prefix, middle, suffix = whole[: a - begin], whole[a - begin : b - begin], whole[b - begin :]
        if order % 100 < suffix_first:
            return n, "spm", before, until - before, b"".join([suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle])
        return n, "psm", before, until - before, b"".join([prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle])

    def run(batches):
        summaries = Summaries()
        for rows, texts in chunks(batches, "output"):
            units = Units(texts, summaries)
            bounds, draws = texts.offsets.tolist(), rows.column(rows.schema.get_field_index("form")).to_pylist()
            made = [rearrange(units, i, units.data[a:b], a, draw) for i, (a, b, draw) in enumerate(zip(bounds, bounds[1:], draws))]
            n, form, before, within, output = zip(*made)
            columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(within, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(len(own))), *columns], names=schema.names)

    return asked.mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that `fill_in_middle` made an output of."""
    parts = f"transform(array(split({output}, '<[PSM]>')), p -> if({form} = 'psm', concat(p[1], p[3], p[2]), concat(p[2], p[3], p[1])))[0]"
    return F.expr(f"if({form} = 'plain', {output}, {parts})")
