"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. A line's own surface and that of the lines
beside it speak for one or the other, and so does the label of its neighbour.
The forward-backward algorithm gives each line's probability of being good,
and their mean, weighted by the lines' lengths, is the document's score.

Only documents carry labels, so in training each line takes its document's.
The model is a few dozen numbers fitted on a sample of labelled documents
whose size is a parameter; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from campusflow.llm.text_stats import SYMBOLS, line_spans
from campusflow.llm.words import SPACE, Chunk, chunks, row_sums

#: Labelled documents that the model is fitted on at most.
LABELLED = 4000
#: Lines of a chain in training.
CHAIN = 40


def line_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that has a word, its bytes, and where each text's lines begin."""
    data, words = chunk.data, chunk.words()
    begins, ends, row = line_spans(chunk)
    first, stop = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    full = stop > first
    begins, ends, row, first, stop = begins[full], ends[full], row[full], first[full], stop[full]

    def share(mask: np.ndarray, of: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (total[b] - total[a]) / of

    n_words, size = stop - first, np.maximum(ends - begins, 1)
    last = data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    line = np.repeat(np.arange(len(row)), n_words)
    own = np.sort(words.hashes >> np.uint64(24) | line.astype(np.uint64) << np.uint64(40))
    fresh = np.concatenate([[True], own[1:] != own[:-1]]) if len(own) else np.zeros(0, bool)
    keys = chunk.spans_hash(begins, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    own = np.column_stack([
        np.log1p(n_words) / 4,
        share(~SPACE[data], n_words, begins, ends) / 10,
        np.minimum(10 * share(SYMBOLS[data], size, begins, ends), 2),
        2 * share((data >= 65) & (data <= 90), size, begins, ends),
        4 * share((data >= 48) & (data <= 57), size, begins, ends),
        share(last == 33, n_words, first, stop),
        2 * (1 - share(fresh, n_words, first, stop)),
        again,
    ])
    starts = np.searchsorted(row, np.arange(chunk.size + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    if len(own):
        same = row[1:] == row[:-1]
        before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.column_stack([own, before, after, np.ones(len(own))]), ends - begins, starts


def marginals(scores: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected count of each pair of neighbouring labels.

    `scores` are log odds from the features, `links` the positive weights of
    label pairs. All texts advance together, one line a step, longest first.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = starts[:-1][order], lengths[order]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emit = np.column_stack([1 - good, good])
    ahead, behind = np.ones((len(scores), 2)), np.ones((len(scores), 2))
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with over t lines
    for t in range(longest):
        at = begins[: active[t]] + t
        now = emit[at] if t == 0 else (ahead[at - 1] @ links) * emit[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begins[: active[t + 1]] + t
        now = (emit[at + 1] * behind[at + 1]) @ links.T
        behind[at] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    both /= both.sum(1, keepdims=True)
    inner = np.ones(len(scores), bool)
    inner[starts[:-1][np.diff(starts) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * links * (emit[at] * behind[at])[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return both[:, 1], pairs.sum(0)


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    links: np.ndarray
    prior: float  # share of good documents: the score of a text without words

    def scores(self, chunk: Chunk) -> np.ndarray:
        features, size, starts = line_features(chunk)
        good, _ = marginals(features @ self.weights, starts, self.links)
        total = row_sums(size, starts)
        return np.where(total > 0, row_sums(good * size, starts) / np.maximum(total, 1), self.prior)


def fit_lines(features: np.ndarray, starts: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> LineModel:
    """Maximum likelihood with a quadratic penalty, by Adam; `good` has a 0 or 1 for each text.

    Chains of over CHAIN lines are fitted in parts, each a chain of its own.
    """
    line_good = np.repeat(good.astype(float), np.diff(starts))
    begins = np.concatenate([np.zeros(0, int), *(np.arange(a, b, CHAIN) for a, b in zip(starts, starts[1:]))])
    starts = np.append(begins, len(features))
    same = np.diff(starts) - 1
    bad_part = line_good[begins] == 0
    seen = np.diag([same[bad_part].sum(), same[~bad_part].sum()]).astype(float)
    params = np.zeros(features.shape[1] + 4)
    mean, square, n = np.zeros_like(params), np.zeros_like(params), max(len(features), 1)
    for step in range(1, steps + 1):
        links = np.exp(params[-4:].reshape(2, 2))
        found, pairs = marginals(features @ params[:-4], starts, links)
        slope = np.concatenate([features.T @ (line_good - found), (seen - pairs).ravel()]) / n - penalty * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(params[:-4], np.exp(params[-4:].reshape(2, 2)), float(good.mean()) if len(good) else 0.5)


def fit_line_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_labelled: int = LABELLED) -> LineModel:
    """Fit on at most `most_labelled` documents labelled 0 (bad) or 1 (good), those with the smallest hash of their key.

    Labels without key or value are ignored; of several labels of a key, the
    lowest counts. Without any label, every text scores 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(most_labelled)
    chosen = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(sample), key)

    def run(batches):
        for rows, chunk in chunks(batches, text):
            features, _, starts = line_features(chunk)
            lines = [features[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(key), rows.column("_label").cast(pa.int32()), pa.array(lines, pa.binary())], names=["key", "label", "lines"])

    key_type = docs.schema[key].dataType.simpleString()
    rows = chosen.mapInArrow(run, f"key {key_type}, label int, lines binary").toPandas().sort_values(["key", "label"])
    width = line_features(Chunk(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    held = [np.frombuffer(x, float).reshape(-1, width) for x in rows["lines"]]
    features = np.concatenate([np.zeros((0, width)), *held])
    return fit_lines(features, np.cumsum([0, *map(len, held)]), rows["label"].to_numpy(int))


def score_documents(docs: DataFrame, model: LineModel, text: str = "text", keep_text: bool = True, score: str = "score") -> DataFrame:
    """Adds the score of each text, from 0 (bad) to 1 (good).

    A null text, or one without words, scores the share of good documents
    among those that the model was fitted on.
    """
    docs = docs.drop(score)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = StructType([*kept, StructField(score, DoubleType())])

    def run(batches):
        for rows, chunk in chunks(batches, text):
            columns = [rows.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.scores(chunk), pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)
