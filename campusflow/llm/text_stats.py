"""Counts that describe a text's surface, for quality rules.

All of them come from one pass over whole texts. A null or empty text has
zeros everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from campusflow.llm.words import SPACE, Chunk, chunks, covered, repeated, row_sums

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Words in a window whose repetition within a text counts as repeated words.
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: Shares of the text that rules test; each is independent of its length.
RATIOS = ("mean_word_chars", "symbol_share", "upper_share", "digit_share", "stop_mark_share", "bang_share", "distinct_word_share", "dup_line_share", "repeat_word_share")


def line_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and row of each line of each text; an empty text has one line."""
    breaks = np.flatnonzero(chunk.data == 10)
    row = np.searchsorted(chunk.offsets, breaks, "right") - 1
    begins = np.concatenate([chunk.offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(chunk.size), row])
    ends = np.concatenate([breaks, chunk.offsets[1:]])
    return begins[order := np.lexsort((begins, rows))], ends[np.lexsort((ends, np.concatenate([row, np.arange(chunk.size)])))], rows[order]


def measure(chunk: Chunk) -> dict[str, np.ndarray]:
    """COUNTS and RATIOS of each text of a chunk."""
    data, at = chunk.data, chunk.offsets
    words = chunk.words()
    count = lambda mask: row_sums(mask, at)
    n_words = words.counts
    word_chars = count(~SPACE[data] & ((data & 0xC0) != 0x80))

    begins, ends, line_row = line_spans(chunk)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends, line_row = begins[has_word], ends[has_word], line_row[has_word]
    keys = chunk.spans_hash(begins, ends) + line_row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False  # the first of each

    window, hashes = words.windows(REPEAT_WINDOW)
    again_at = window[repeated(hashes + words.row[window].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    in_repeat = covered(len(words.starts), again_at, REPEAT_WINDOW)

    own = np.sort(words.hashes >> np.uint64(20) | words.row.astype(np.uint64) << np.uint64(44))
    fresh = np.concatenate([[True], own[1:] != own[:-1]]) if len(own) else np.zeros(0, bool)

    last = data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[again], minlength=chunk.size),
        "n_repeat_words": row_sums(in_repeat, words.first),
        "n_lines": np.bincount(line_row, minlength=chunk.size),
    }
    per_word, per_char = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    out |= {
        "mean_word_chars": word_chars / per_word,
        "symbol_share": out["n_symbols"] / per_char,
        "upper_share": count((data >= 65) & (data <= 90)) / per_char,
        "digit_share": count((data >= 48) & (data <= 57)) / per_char,
        "stop_mark_share": row_sums(last == 46, words.first) / per_word,
        "bang_share": row_sums(last == 33, words.first) / per_word,
        "distinct_word_share": row_sums(fresh, words.first) / per_word,
        "dup_line_share": out["n_dup_lines"] / np.maximum(out["n_lines"], 1),
        "repeat_word_share": out["n_repeat_words"] / per_word,
    }
    return out


def with_text_stats(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds COUNTS and RATIOS; columns already named so are replaced."""
    docs = docs.drop(*COUNTS, *RATIOS)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = StructType(kept + [StructField(n, LongType()) for n in COUNTS] + [StructField(n, DoubleType()) for n in RATIOS])

    def run(batches):
        for rows, chunk in chunks(batches, text):
            made = measure(chunk)
            columns = [rows.column(f.name) for f in kept]
            columns += [pa.array(made[n], pa.int64()) for n in COUNTS] + [pa.array(made[n], pa.float64()) for n in RATIOS]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
