"""Type 2 history: versions of a key, each with a validity interval.

Two ways to build the same history:

* ``scd2_snapshot`` applies one source snapshot to a persisted history. This
  is the weekly step.
* ``scd2_backfill`` replays every batch at once. The source at batch b is the
  latest row per key over batches <= b, a running maximum over batches, and a
  version opens wherever the tracked attributes differ from the previous
  batch's. Keys are first reduced to one row per batch (map-side), so a key
  re-sent every week costs a handful of rows, not a group of all its sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.keys import timestamp_literal

from campusflow.operators.dedup import latest_per_key


def _changed(a: Column, b: Column, tracked: Sequence[str]) -> Column:
    """True when any tracked field differs between structs a and b (NULL equals NULL)."""
    diff = F.lit(False)
    for t in tracked:
        diff = diff | ~a[t].eqNullSafe(b[t])
    return diff


def _changed_sql(a: str, b: str, tracked: Sequence[str]) -> str:
    return "(" + " OR ".join(f"NOT ({a}.`{t}` <=> {b}.`{t}`)" for t in tracked) + ")"


def scd2_snapshot(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    columns: Sequence[str],
    as_of,
) -> DataFrame:
    """Apply one snapshot of `source` (unique per key) to `history`.

    A new key opens a version; a change in a tracked column closes the open
    version at `as_of` and opens another. Other changes do nothing. Keys
    missing from the source stay open. Rerunning with the same snapshot
    changes nothing. History columns: `columns`, valid_from, valid_to.
    """
    as_of_col = timestamp_literal(as_of)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    h = open_.select(*keys, F.struct(*columns, "valid_from").alias("_h"))
    s = source.select(*keys, F.struct(*columns).alias("_s"))
    j = h.join(s, list(keys), "full_outer")
    changed = F.col("_h").isNotNull() & F.col("_s").isNotNull() & _changed(F.col("_h"), F.col("_s"), tracked)
    null_ts = F.lit(None).cast("timestamp_ntz")
    kept = F.when(
        F.col("_h").isNotNull(),
        F.struct(
            *[F.col("_h")[c].alias(c) for c in columns],
            F.col("_h")["valid_from"].alias("valid_from"),
            F.when(changed, as_of_col).otherwise(null_ts).alias("valid_to"),
        ),
    )
    opened = F.when(
        F.col("_s").isNotNull() & (F.col("_h").isNull() | changed),
        F.struct(
            *[F.col("_s")[c].alias(c) for c in columns],
            as_of_col.alias("valid_from"),
            null_ts.alias("valid_to"),
        ),
    )
    stepped = j.select(F.explode(F.filter(F.array(kept, opened), lambda v: v.isNotNull())).alias("_v")).select("_v.*")
    return closed.select(*columns, "valid_from", "valid_to").unionByName(stepped)


def scd2_backfill(
    candidates: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str],
    batch_as_of: DataFrame,
    batch_col: str = "batch_id",
    tasks: int | None = None,
) -> DataFrame:
    """History after replaying every batch in `batch_col` order.

    `candidates` are the valid rows of all batches; the source of batch b is
    latest_per_key (by `by`) over rows of batches <= b. `batch_as_of` maps
    each batch to its snapshot time (batch_col, as_of). Result columns:
    `columns`, valid_from, valid_to, opened_in and closed_in (the batches
    that opened and closed the version; closed_in NULL while open). `tasks` is
    the number of tasks that rank the rows, if Spark's usual one is too small.
    """
    per_batch = latest_per_key(candidates, [*keys, batch_col], by, deal_by=keys, tasks=tasks)
    payload = [c for c in dict.fromkeys([*by, *columns])]
    k = ", ".join(f"`{c}`" for c in keys)
    b = f"`{batch_col}`"
    by_key = f"PARTITION BY {k} ORDER BY {b}"
    running = per_batch.selectExpr(
        *[f"`{c}`" for c in keys],
        b,
        "max(struct(" + ", ".join(f"`{c}`" for c in payload) + f")) OVER ({by_key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _src",
    )
    flagged = running.selectExpr(
        "*", f"lag(_src) OVER ({by_key}) AS _prev"
    ).where(F.expr(f"_prev IS NULL OR {_changed_sql('_src', '_prev', tracked)}"))
    versions = flagged.selectExpr(*[f"`{c}`" for c in keys], b, *[f"_src.`{c}` AS `{c}`" for c in columns if c not in keys])
    versions = versions.join(batch_as_of, batch_col)
    return versions.selectExpr(
        *[f"`{c}`" for c in columns],
        "CAST(as_of AS timestamp_ntz) AS valid_from",
        f"CAST(lead(as_of) OVER ({by_key}) AS timestamp_ntz) AS valid_to",
        f"{b} AS opened_in",
        f"lead({b}) OVER ({by_key}) AS closed_in",
    )
