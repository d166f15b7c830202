"""Exact and approximate quantiles over many columns at once.

``F.percentile`` and ``F.median`` keep a map of every distinct value of a
column in one aggregation buffer, which does not survive billions of distinct
amounts. ``exact_quantiles`` instead:

1. takes counts and a Greenwald-Khanna sketch of every column in one pass,
   giving a value bracket around the wanted rank (its rank error is at most
   n / accuracy);
2. counts, exactly, the values below each bracket;
3. histograms only the values inside the brackets (``groupBy(column, value)``
   with partial aggregation), runs a per-column cumulative count over that
   bounded histogram and picks the two order statistics around the rank.

Only two numbers per column reach the driver. A bracket that misses the rank
is widened: to the whole column when the column is small, else to a wider
sketch band. Columns of at most ``small_limit`` present values skip the
sketch bracket altogether.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20000
SMALL_LIMIT = 100000


@dataclass(frozen=True)
class OrderStats:
    """The order statistics x_k and x_{k+1} of a column around a rank h."""

    n: int
    h: float
    lower: float | None
    upper: float | None

    def linear(self) -> float | None:
        """x_k + (h - k)(x_{k+1} - x_k): linear interpolation between ranks."""
        if self.lower is None:
            return None
        k = math.floor(self.h)
        frac = self.h - k
        if frac == 0 or self.upper is None:
            return self.lower
        return self.lower + frac * (self.upper - self.lower)

    def midpoint(self) -> float | None:
        """Mean of the two middle values for an even count (median rule)."""
        if self.lower is None:
            return None
        if self.h == math.floor(self.h) or self.upper is None:
            return self.lower
        return (self.lower + self.upper) / 2.0


def _bracket_histogram(df: DataFrame, cols: Sequence[str], brackets: dict[str, tuple[float, float]]) -> DataFrame:
    items = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        lo, hi = brackets[c]
        cond = v.isNotNull()
        if lo != -math.inf:
            cond = cond & (v >= F.lit(lo))
        if hi != math.inf:
            cond = cond & (v <= F.lit(hi))
        items.append(F.when(cond, F.struct(F.lit(i).alias("c"), v.alias("v"))))
    present = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (df.select(F.explode(present).alias("e"))
            .select("e.c", "e.v")
            .groupBy("c", "v").agg(F.count(F.lit(1)).alias("cnt")))


def _small_order_statistics(df: DataFrame, cols: list[str], probs: dict[str, float]) -> dict[str, OrderStats]:
    """One job for a table known to be small: histogram every column, count
    each column's values and pick the ranks with running counts."""
    hist = _bracket_histogram(df, cols, {c: (-math.inf, math.inf) for c in cols})
    prob = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(i), F.lit(float(probs[c])))])
    running = Window.partitionBy("c").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("c")
    scan = (hist.withColumn("end", F.sum("cnt").over(running)).withColumn("n", F.sum("cnt").over(whole))
            .withColumn("start", F.col("end") - F.col("cnt"))
            .withColumn("k", F.floor(prob[F.col("c")] * (F.col("n") - 1)))
            .withColumn("k1", F.least(F.col("k") + 1, F.col("n") - 1)))
    inside = ((F.col("k") >= F.col("start")) & (F.col("k") < F.col("end"))) | (
        (F.col("k1") >= F.col("start")) & (F.col("k1") < F.col("end")))
    found: dict[str, dict] = {}
    for r in scan.where(inside).select("c", "v", "start", "end", "n").collect():
        c = cols[r["c"]]
        entry = found.setdefault(c, {"n": r["n"], "at": {}})
        n = r["n"]
        k = math.floor(probs[c] * (n - 1))
        for rank in (k, min(k + 1, n - 1)):
            if r["start"] <= rank < r["end"]:
                entry["at"][rank] = r["v"]
    out = {}
    for c in cols:
        if c not in found:
            out[c] = OrderStats(0, 0.0, None, None)
            continue
        n = found[c]["n"]
        k = math.floor(probs[c] * (n - 1))
        out[c] = OrderStats(n, probs[c] * (n - 1), found[c]["at"][k], found[c]["at"][min(k + 1, n - 1)])
    return out


def order_statistics(df: DataFrame, cols: Sequence[str], p: float | dict[str, float], *,
                     accuracy: int = DEFAULT_ACCURACY, small_limit: int = SMALL_LIMIT,
                     known_rows: int | None = None) -> dict[str, OrderStats]:
    """x_k and x_{k+1} with k = floor(p (n - 1)) for every column, exactly.

    ``p`` is one probability for all columns or one per column. ``known_rows``
    (the frame's row count, if already known) lets a small frame skip the
    sketch pass.
    """
    cols = list(cols)
    if not cols:
        return {}
    probs = p if isinstance(p, dict) else {c: p for c in cols}
    if known_rows is not None and known_rows <= small_limit:
        return _small_order_statistics(df, cols, probs)
    margin = 3.0 / accuracy
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        p_lo, p_hi = max(0.0, probs[c] - margin), min(1.0, probs[c] + margin)
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.percentile_approx(v, [p_lo, p_hi], accuracy).alias(f"q{i}"))
    first = df.agg(*aggs).first()
    counts = {c: int(first[f"n{i}"]) for i, c in enumerate(cols)}
    sketch = {c: first[f"q{i}"] for i, c in enumerate(cols)}

    brackets = {}
    for c in cols:
        if counts[c] <= small_limit or sketch[c] is None:
            brackets[c] = (-math.inf, math.inf)
        else:
            brackets[c] = (float(sketch[c][0]), float(sketch[c][1]))

    for _attempt in range(3):
        bounded = [c for c in cols if counts[c] > 0 and brackets[c][0] != -math.inf]
        below = {c: 0 for c in cols}
        if bounded:
            row = df.agg(*[F.count_if(F.col(c).cast("double") < F.lit(brackets[c][0])).alias(f"b{i}")
                           for i, c in enumerate(bounded)]).first()
            below.update({c: int(row[f"b{i}"]) for i, c in enumerate(bounded)})
        needed = {}
        for c in cols:
            n = counts[c]
            if n == 0:
                continue
            k = math.floor(probs[c] * (n - 1))
            needed[c] = (k, min(k + 1, n - 1))
        if not needed:
            return {c: OrderStats(0, 0.0, None, None) for c in cols}
        hist = _bracket_histogram(df, [c for c in cols if c in needed], brackets)
        index = {i: c for i, c in enumerate([c for c in cols if c in needed])}
        offsets = F.create_map(*[x for i, c in index.items() for x in (F.lit(i), F.lit(below[c]))])
        wanted = F.create_map(*[x for i, c in index.items()
                                for x in (F.lit(i), F.array(F.lit(needed[c][0]), F.lit(needed[c][1])))])
        w = Window.partitionBy("c").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        picked = (hist.withColumn("end", F.sum("cnt").over(w) + offsets[F.col("c")])
                  .withColumn("start", F.col("end") - F.col("cnt"))
                  .withColumn("want", wanted[F.col("c")])
                  .where(((F.col("want")[0] >= F.col("start")) & (F.col("want")[0] < F.col("end")))
                         | ((F.col("want")[1] >= F.col("start")) & (F.col("want")[1] < F.col("end"))))
                  .select("c", "v", "start", "end", "want")
                  .collect())
        found: dict[str, dict[int, float]] = {}
        for r in picked:
            c = index[r["c"]]
            for rank in r["want"]:
                if r["start"] <= rank < r["end"]:
                    found.setdefault(c, {})[rank] = r["v"]
        missing = [c for c in needed if set(needed[c]) - set(found.get(c, {}))]
        if not missing:
            out = {}
            for c in cols:
                n = counts[c]
                if n == 0:
                    out[c] = OrderStats(0, 0.0, None, None)
                    continue
                k, k1 = needed[c]
                out[c] = OrderStats(n, probs[c] * (n - 1), found[c][k], found[c][k1])
            return out
        # A missed bracket is widened: a small column to all its values, a
        # large one to a ten times wider sketch band, so no pass ever
        # histograms an unbounded share of a large column.
        wide = [c for c in missing if counts[c] > small_limit]
        for c in missing:
            brackets[c] = (-math.inf, math.inf)
        if wide:
            band = 30.0 / accuracy
            row = df.agg(*[F.percentile_approx(F.col(c).cast("double"),
                                               [max(0.0, probs[c] - band), min(1.0, probs[c] + band)],
                                               accuracy).alias(f"w{i}") for i, c in enumerate(wide)]).first()
            for i, c in enumerate(wide):
                brackets[c] = (float(row[f"w{i}"][0]), float(row[f"w{i}"][1]))
    raise RuntimeError("quantile bracket did not converge")


def exact_quantiles(df: DataFrame, cols: Sequence[str], p: float, **kw) -> dict[str, float | None]:
    """Linearly interpolated p-quantile of each column's present values."""
    return {c: s.linear() for c, s in order_statistics(df, cols, p, **kw).items()}


def exact_medians(df: DataFrame, cols: Sequence[str], **kw) -> dict[str, float | None]:
    """Median of each column's present values; the mean of the two middle ones for an even count."""
    return {c: s.midpoint() for c, s in order_statistics(df, cols, 0.5, **kw).items()}


def sketch_quantiles(df: DataFrame, cols: Sequence[str], p: float, accuracy: int = 10000) -> dict[str, float | None]:
    """One present value per column whose rank is within n / accuracy of p n
    (Greenwald-Khanna); one pass, fixed memory per column."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), p, accuracy).alias(f"q{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (None if row[f"q{i}"] is None else float(row[f"q{i}"])) for i, c in enumerate(cols)}


def values_at_ranks(df: DataFrame, col: str, ranks: Sequence[int], *, accuracy: int = DEFAULT_ACCURACY,
                    small_limit: int = SMALL_LIMIT) -> dict[int, object]:
    """The values at the given 0-based ranks of one column in ascending
    order, exactly, in the column's own type (64-bit keys stay exact).

    Same method as ``order_statistics``: a sketch bracket around the ranks,
    an exact count below it, and a running count over the bounded histogram
    of the values inside it.
    """
    c = F.col(col)
    ranks = sorted(set(int(r) for r in ranks))
    n = df.agg(F.count(c).alias("n")).first()["n"]
    if not ranks:
        return {}
    if ranks[0] < 0 or ranks[-1] >= n:
        raise ValueError(f"ranks {ranks[0]}..{ranks[-1]} outside 0..{n - 1}")
    def sketch_bracket(margin: float) -> tuple:
        p_lo, p_hi = max(0.0, ranks[0] / n - margin), min(1.0, (ranks[-1] + 1) / n + margin)
        q = df.agg(F.percentile_approx(c, [p_lo, p_hi], accuracy).alias("q")).first()["q"]
        return q[0], q[1]

    bracket = sketch_bracket(3.0 / accuracy) if n > small_limit else None
    for attempt in range(3):
        inside = c.isNotNull()
        below = 0
        if bracket is not None:
            inside = inside & (c >= F.lit(bracket[0])) & (c <= F.lit(bracket[1]))
            below = df.where(c < F.lit(bracket[0])).count()
        hist = df.where(inside).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
        w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        scan = hist.withColumn("end", F.sum("cnt").over(w) + F.lit(below)).withColumn("start", F.col("end") - F.col("cnt"))
        cond = F.lit(False)
        for r in ranks:
            cond = cond | ((F.col("start") <= F.lit(r)) & (F.lit(r) < F.col("end")))
        found = {}
        for row in scan.where(cond).collect():
            for r in ranks:
                if row["start"] <= r < row["end"]:
                    found[r] = row["v"]
        if len(found) == len(ranks):
            return found
        # Widen a missed bracket: a small column to all values, a large one to
        # a wider sketch band.
        bracket = sketch_bracket(30.0 / accuracy) if n > small_limit and attempt == 0 else None
        if bracket is None and n > small_limit and attempt > 0:
            raise RuntimeError("rank bracket did not converge")
    raise RuntimeError("rank bracket did not converge")
