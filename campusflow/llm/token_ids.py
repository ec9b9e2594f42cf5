"""Byte-pair encoding and decoding of whole texts, split at forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged, so the text may be cut between the two: the fragments on both
sides are encoded independently and their ids concatenated. The cuts are only
taken where the tokenizer's own first split (words with a leading space,
contractions, runs of white space) can't see across them either. Fragments are a
few hundred bytes long: much shorter ones cost more calls than they save merges,
and in long ones a word without end would take time by the square of its length.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from campusflow.llm.words import SPACE, Chunk, chunks, distinct, runs

#: How a byte-level tokenizer first splits a text; merges don't cross these parts.
FIRST_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text is cut at the first forced boundary after each of so many bytes.
FRAGMENT_BYTES = 500


@lru_cache(1)
def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: a
    printable Latin-1 character for itself, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentCoder:
    """A byte-level tokenizer, given as the JSON text of its file.

    The file must be of the common kind whose ids follow the order of its
    merges and whose first split is the byte-level one without a prefix space.
    """

    def __init__(self, definition: str):
        import tiktoken

        made = json.loads(definition)
        first = made["pre_tokenizer"] or {}
        if made["normalizer"] or first.get("type") != "ByteLevel" or first["add_prefix_space"] or not first["use_regex"]:
            raise ValueError("only byte-level tokenizers without normalizer and prefix space can be split here")
        self.definition = definition
        alphabet = byte_alphabet()
        added = {t["id"]: t["content"].encode() for t in made["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in made["model"]["vocab"].items() if i not in added}
        self.added = list(added.values())
        self.token_bytes = [b""] * (max([*ranks.values(), *added]) + 1)
        for token, i in [*ranks.items(), *((t, i) for i, t in added.items())]:
            self.token_bytes[i] = token
        self.ranked = tiktoken.Encoding("fragments", pat_str=FIRST_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_ends = np.cumsum([0, *map(len, self.token_bytes)])
        self.token_data = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        inside = np.zeros((256, 256), bool)
        for token in self.token_bytes:
            if len(token) > 1:
                pair = np.frombuffer(token, np.uint8)
                inside[pair[:-1], pair[1:]] = True
        byte = np.arange(256)
        letter = ((byte | 32) >= 97) & ((byte | 32) <= 122)
        new_word = ~SPACE[:, None] & SPACE[None, :]
        #: For two neighbouring bytes, the first times 256 plus the second: may they be parted?
        self.parted = (~inside & (new_word | letter[:, None] & letter[None, :])).ravel()

    @cached_property
    def tokenizer(self):
        """The whole tokenizer; only fragments with the text of an added token need it."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        made = Tokenizer.from_str(self.definition)
        made.no_truncation()
        made.no_padding()
        return made

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places where a new fragment begins, in ascending order, without 0."""
        at = np.flatnonzero(self.parted[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]]) + 1
        before = [data[np.maximum(at - k, 0)] for k in (1, 2, 3)]
        # White space after other text starts a new word of the first split.
        # Beyond ASCII, 0xC3 begins letters (and × and ÷), never white space.
        word = SPACE[data[at]] & ((before[0] < 128) | (before[1] == 0xC3))
        # Letters belong together there, but for contractions as in "we're".
        plain = (before[0] != 39) & (before[1] != 39) & (before[2] != 39)
        return at[word | ~SPACE[data[at]] & plain]

    def fragment_ids(self, fragment: bytes) -> list[int]:
        if any(token in fragment for token in self.added):
            return self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        return self.ranked.encode_ordinary(fragment.decode())

    def encode(self, chunk: Chunk) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cuts = self.cuts(chunk.data)
        wanted = np.searchsorted(cuts, np.arange(FRAGMENT_BYTES, len(chunk.data), FRAGMENT_BYTES))
        marks = distinct(np.concatenate([cuts[wanted[wanted < len(cuts)]], chunk.offsets]))
        held = chunk.data.tobytes()
        found = [array("I", self.fragment_ids(held[a:b])) for a, b in pairwise(marks.tolist())]
        ids = np.frombuffer(b"".join(found), np.uint32).astype("<u4", copy=False)
        ends = np.cumsum([0, *map(len, found)])[np.searchsorted(marks, chunk.offsets)].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(ends)]

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        begins = self.token_ends[tokens]
        return self.token_data[runs(begins, self.token_ends[tokens + 1] - begins)].tobytes().decode("utf-8", "replace")


@lru_cache(1)
def coder_of(definition: str) -> FragmentCoder:
    """The coder of a Python worker, which serves one task after another."""
    return FragmentCoder(definition)


def _with(df: DataFrame, *fields: StructField) -> StructType:
    names = {f.name for f in fields}
    return StructType([f for f in df.schema.fields if f.name not in names] + list(fields))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Adds `n_tokens` and `token_ids` (little-endian unsigned 32-bit integers).

    The ids are those that the tokenizers library gives for the whole text
    without special tokens added. A null or empty text has no ids. The text is
    left out unless `keep_text`; columns already named so are replaced.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    kept = docs.drop("n_tokens", "token_ids")
    schema = _with(kept if keep_text else kept.drop(text), StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()))

    def run(batches):
        coder = coder_of(definition)
        for rows, chunk in chunks(batches, text):
            ids = coder.encode(chunk)
            made = {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "token_ids": pa.array(ids, pa.binary())}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else rows.column(n) for n in schema.names], names=schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replaces `token_ids` by the text that they stand for; null ids give null."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = _with(encoded.drop("token_ids"), StructField(text, StringType()))

    def run(batches):
        coder = coder_of(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [None if x is None else coder.decode(x) for x in rows.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text else rows.column(n) for n in schema.names], names=schema.names)

    return encoded.mapInArrow(run, schema)
