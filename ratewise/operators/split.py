"""Splitting review rows into training and test parts.

The default split hashes each row's record fields with a seed, so a row's part
depends only on its values: it is the same on every run, every partitioning
and every retry of a lost task, and needs no shuffle or sort.  Exact repeats
of a row share its part, which keeps copies of one review from landing on
both sides.  ``method="random"`` keeps ``randomSplit`` for parity with jobs
that used it; its parts change with the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.schemas import REVIEW_FIELDS

_RESOLUTION = 1 << 24


def part_index(
    cols: Sequence[str], weights: Sequence[float] = (0.8, 0.2), seed: int = 100
) -> Column:
    """0-based index of the part each row falls in, from a seeded row hash."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(int(round(acc * _RESOLUTION)))
    u = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]), F.lit(_RESOLUTION))
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def split_train_test(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 100,
    method: str = "hash",
    cols: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Disjoint parts that together are ``df``, of about ``weights`` each."""
    if method == "random":
        return df.randomSplit(list(weights), seed=seed)
    cols = [c for c in (cols or REVIEW_FIELDS) if c in df.columns]
    tagged = df.withColumn("_part", part_index(cols, weights, seed))
    return [tagged.filter(F.col("_part") == i).drop("_part") for i in range(len(weights))]


def with_part(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 100,
    cols: Sequence[str] | None = None,
    name: str = "part",
) -> DataFrame:
    """``df`` with the hash split's part index as a column."""
    cols = [c for c in (cols or REVIEW_FIELDS) if c in df.columns]
    return df.withColumn(name, part_index(cols, weights, seed))
