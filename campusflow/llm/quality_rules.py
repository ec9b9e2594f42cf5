"""Ordered quality rules learned from labelled texts.

Sequential covering: each round grows one conjunction of thresholds that
singles out bad texts, adding the condition with the largest information gain
while it gains, then prunes conditions that don't help on rows held back for
it. The rows that the rule covers leave, and the next rule is grown on the
rest. The rules stay readable and are applied as one Spark conditional
expression, first match first.

Learning takes a sample of labelled texts whose size is a parameter; the rules
then judge every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.text_stats import RATIOS, with_text_stats

#: Labelled texts that rules are learned from at most.
LABELLED = 8000
#: Candidate thresholds for each statistic.
CUTS = 24
#: A rule must be right about at least this share of the texts it rejects.
PRECISION = 0.9
#: Over 30 % of the words lie in repeated windows.
REPETITIVE = "100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """Rejects a text if every (statistic, above, threshold) holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(stats.values()))), bool)
        for name, above, threshold in self.conditions:
            out &= stats[name] > threshold if above else stats[name] <= threshold
        return out

    def expression(self) -> Column:
        parts = [f"`{name}` {'>' if above else '<='} {threshold!r}D" for name, above, threshold in self.conditions]
        return F.expr(" AND ".join(parts))

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {threshold:.4g}" for name, above, threshold in self.conditions)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (np.log2(bad / (bad + good)) - np.log2(bad_before / (bad_before + good_before)))


def _grow(stats: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    within, conditions = np.ones(len(bad), bool), []
    while len(conditions) < longest and (good := int((within & ~bad).sum())):
        hits, best = int((within & bad).sum()), (1e-9, None, None)
        for name, values in stats.items():
            seen = np.unique(np.quantile(values[within], np.linspace(0, 1, CUTS)))
            for threshold in (seen[1:] + seen[:-1]) / 2:
                above = values > threshold
                for side in (True, False):
                    covered = within & (above if side else ~above)
                    gain = _gain(int((covered & bad).sum()), int((covered & ~bad).sum()), hits, good)
                    if gain > best[0]:
                        best = (gain, (name, side, float(threshold)), covered)
        if best[1] is None:
            break
        conditions.append(best[1])
        within = best[2]
    return Rule(tuple(conditions))


def _worth(rule: Rule, stats: dict[str, np.ndarray], bad: np.ndarray) -> float:
    held = rule.holds(stats)
    hits, false = int((held & bad).sum()), int((held & ~bad).sum())
    return (hits - false) / (hits + false) if hits + false else -1.0


def learn_rules(stats: dict[str, np.ndarray], bad: np.ndarray, most: int = 12, longest: int = 4, precision: float = PRECISION, seed: int = 7) -> list[Rule]:
    """Rules in the order found; none if no text is bad or none can be told apart."""
    rules, left = [], np.ones(len(bad), bool)
    prune_on = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    while len(rules) < most and (left & bad & ~prune_on).sum() >= 3:
        part = lambda rows: ({n: v[rows] for n, v in stats.items()}, bad[rows])
        growing, pruning = part(left & ~prune_on), part(left & prune_on)
        rule = _grow(*growing, longest)
        while len(rule.conditions) > 1:
            shorter = max((Rule(rule.conditions[:k] + rule.conditions[k + 1 :]) for k in range(len(rule.conditions))), key=lambda r: _worth(r, *pruning))
            if _worth(shorter, *pruning) < _worth(rule, *pruning):
                break
            rule = shorter
        held = rule.holds(stats) & left
        if not rule.conditions or not held.any() or bad[held].mean() < precision:
            break
        rules.append(rule)
        left &= ~held
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule, from 1, that rejects a text; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    out = F.when(rules[0].expression(), 1)
    for k, rule in enumerate(rules[1:], 2):
        out = out.when(rule.expression(), k)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_labelled: int = LABELLED) -> list[Rule]:
    """Learn from at most `most_labelled` texts labelled 0 (bad) or 1 (good).

    The sample is the same for the same labels: those with the smallest hash of
    their key. Labels without a key, a value or a text are ignored; of several
    labels of a key, the lowest counts.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(most_labelled)
    chosen = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(sample), key)
    rows = with_text_stats(chosen, text, keep_text=False).select("_label", *RATIOS).toPandas().sort_values(list(RATIOS))
    stats = {n: rows[n].to_numpy(float) for n in RATIOS}
    return learn_rules(stats, rows["_label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds the text's statistics, `base_failed`, `rule` and `kept`.

    A text of under 20 words, or with over 30 % of its words in repeated
    windows, fails at once; others are kept unless a rule (`rule`: its number)
    rejects them. Null and empty texts have no words and fail.
    """
    failed = F.expr(f"n_words < 20 OR {REPETITIVE}")
    judged = with_text_stats(docs.drop("base_failed", "rule", "kept"), text, keep_text)
    return judged.withColumn("base_failed", failed).withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
