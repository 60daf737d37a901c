"""Exact order statistics, quantiles, buckets and scaling.

Quantiles here are exact and interpolate linearly: quantile ``p`` of ``n``
sorted values sits at 0-based position ``p·(n−1)``.  They are computed by
distributed selection instead of a global sort or a single-task percentile
buffer:

1. count the candidate rows and estimate their distinct keys;
2. while a bracket holds too many distinct keys to gather, draw a small
   seeded sample inside it, take sample keys on both sides of each target
   rank as a narrower bracket, and count the rows below and inside it in one
   aggregate (a bracket that misses its rank is retried wider);
3. gather the grouped key counts of the final brackets, whose size is
   bounded by ``collect_limit``, and walk their cumulative counts.

Only samples, bracket counts and bounded brackets reach the driver, so the
same code serves a few thousand rows and billions, and a key that holds a
third of all rows is resolved as one bracket of a single value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal, localcontext
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import lexicographic_compare, lexicographic_less

COLLECT_LIMIT = 100_000
SAMPLE_ROWS = 20_000


@dataclass
class _Region:
    lo: tuple | None          # inclusive lower key bound, None for unbounded
    hi: tuple | None          # inclusive upper key bound, None for unbounded
    below: int                # rows with a key strictly below ``lo``
    size: int                 # rows inside the bracket
    distinct: int             # estimated distinct keys inside the bracket
    ranks: list[int] = field(default_factory=list)
    widen: float = 1.0


def _inside(cols: Sequence[str], lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & lexicographic_compare(cols, lo, strict=False)
    if hi is not None:
        cond = cond & lexicographic_less(cols, hi, strict=False)
    return cond


def _key_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def values_at_ranks(df: DataFrame, order_cols: Sequence[str],
                    ranks: Sequence[int] | Callable[[int], Sequence[int]], *,
                    collect_limit: int = COLLECT_LIMIT, sample_rows: int = SAMPLE_ROWS,
                    seed: int = 17, max_rounds: int = 200,
                    known: tuple[int, int] | None = None) -> tuple[int, dict[int, tuple]]:
    """Keys at 1-based ``ranks`` of ``df`` sorted ascending by ``order_cols``.

    Returns ``(n, {rank: key tuple})``.  ``ranks`` may be a function of the
    row count ``n``.  Order columns must hold no nulls; the caller filters
    them.  Ties are ordinary: a key repeated ``c`` times fills ``c`` ranks.
    ``known`` passes an already counted ``(rows, distinct keys estimate)``.
    """
    cols = list(order_cols)
    keyed = df.select(*cols)
    if known is None:
        first = keyed.agg(F.count(F.lit(1)).alias("n"),
                          F.approx_count_distinct(_key_struct(cols)).alias("d")).first()
        n, distinct = int(first["n"]), int(first["d"])
    else:
        n, distinct = known
    wanted = sorted(set(ranks(n) if callable(ranks) else ranks))
    for r in wanted:
        if r < 1 or r > n:
            raise ValueError(f"rank {r} outside 1..{n}")
    if not wanted:
        return n, {}
    answers = select_in_regions(keyed, cols, [_Region(None, None, 0, n, distinct, list(wanted))],
                                collect_limit=collect_limit, sample_rows=sample_rows, seed=seed,
                                max_rounds=max_rounds)
    return n, answers


MAX_BRACKETS_PER_JOB = 16


def select_in_regions(keyed: DataFrame, cols: list[str], regions: list[_Region], *,
                      collect_limit: int = COLLECT_LIMIT, sample_rows: int = SAMPLE_ROWS,
                      seed: int = 17, max_rounds: int = 200) -> dict[int, tuple]:
    """Resolve the ranks of brackets whose bounds, rows below and sizes are known."""
    answers: dict[int, tuple] = {}
    bound = max(collect_limit, sample_rows)
    for round_no in range(max_rounds):
        done = [r for r in regions if r.lo is not None and r.lo == r.hi]
        for region in done:
            for rank in region.ranks:
                answers[rank] = region.lo
        regions = [r for r in regions if not (r.lo is not None and r.lo == r.hi)]
        small = sorted((r for r in regions if r.distinct <= collect_limit // 2 or r.size <= bound),
                       key=lambda r: r.distinct)
        large = [r for r in regions if not (r.distinct <= collect_limit // 2 or r.size <= bound)]
        # Gather small brackets in batches whose keys stay within the collect bound.
        batch, held = [], 0
        for region in small:
            if batch and (held + region.distinct > collect_limit or len(batch) == MAX_BRACKETS_PER_JOB):
                _gather(keyed, cols, batch, answers)
                batch, held = [], 0
            batch.append(region)
            held += region.distinct
        if batch:
            _gather(keyed, cols, batch, answers)
        if not large:
            return answers
        narrowed = []
        for i in range(0, len(large), MAX_BRACKETS_PER_JOB // 2):
            narrowed += _narrow(keyed, cols, large[i:i + MAX_BRACKETS_PER_JOB // 2], sample_rows, seed + round_no)
        regions = narrowed
    raise RuntimeError(f"selection did not converge in {max_rounds} rounds")


def _gather(keyed: DataFrame, cols: list[str], regions: list[_Region], answers: dict) -> None:
    cond = None
    for region in regions:
        inside = _inside(cols, region.lo, region.hi)
        cond = inside if cond is None else (cond | inside)
    rows = keyed.where(cond).groupBy(*cols).count().collect()
    keys = sorted((tuple(row[c] for c in cols), int(row["count"])) for row in rows)
    for region in regions:
        running = region.below
        pending = sorted(region.ranks)
        i = 0
        for key, count in keys:
            if region.lo is not None and key < region.lo:
                continue
            if region.hi is not None and key > region.hi:
                break
            running += count
            while i < len(pending) and pending[i] <= running:
                answers[pending[i]] = key
                i += 1
            if i == len(pending):
                break
        if i != len(pending):
            raise RuntimeError("selection bracket lost its rank; input changed while it was read")


def _narrow(keyed: DataFrame, cols: list[str], regions: list[_Region], sample_rows: int, seed: int) -> list[_Region]:
    # One sampling job over all brackets (which may overlap): each keeps about
    # ``sample_rows`` rows, drawn independently per bracket.
    tags = []
    for i, region in enumerate(regions):
        frac = min(1.0, sample_rows / max(region.size, 1))
        cond = _inside(cols, region.lo, region.hi) & (F.rand(seed + 7919 * i) < F.lit(frac))
        tags.append(F.when(cond, F.lit(i)))
    sampled = (keyed.withColumn("_region", F.explode(F.array(*tags)))
               .where(F.col("_region").isNotNull()).collect())
    per_region: dict[int, list[tuple]] = {i: [] for i in range(len(regions))}
    for row in sampled:
        per_region[row["_region"]].append(tuple(row[c] for c in cols))

    # One proposed bracket per rank; ranks with the same bracket share it.
    children: dict[tuple, tuple[_Region, tuple | None, tuple | None, list[int]]] = {}
    for i, region in enumerate(regions):
        sample = sorted(per_region[i])
        m = len(sample)
        for rank in region.ranks:
            lo, hi = region.lo, region.hi
            if m:
                pos = (rank - region.below) * m / region.size
                delta = region.widen * (3.0 * math.sqrt(m) + 2.0)
                i_lo = math.floor(pos - delta) - 1
                i_hi = math.ceil(pos + delta) - 1
                if i_lo >= 0:
                    lo = sample[min(i_lo, m - 1)]
                if i_hi < m:
                    hi = sample[max(i_hi, 0)]
            key = (i, lo, hi)
            if key in children:
                children[key][3].append(rank)
            else:
                children[key] = (region, lo, hi, [rank])
    entries = list(children.values())

    # One counting job: rows below each bracket, inside it, and its distinct keys.
    aggs = []
    key_struct = _key_struct(cols)
    for j, (_, lo, hi, _) in enumerate(entries):
        below = lexicographic_less(cols, lo, strict=True) if lo is not None else F.lit(False)
        inside = _inside(cols, lo, hi)
        aggs += [F.count_if(below).alias(f"b{j}"), F.count_if(inside).alias(f"s{j}"),
                 F.approx_count_distinct(F.when(inside, key_struct)).alias(f"d{j}")]
    counts = keyed.agg(*aggs).first()

    result = []
    retry: dict[int, _Region] = {}
    for j, (parent, lo, hi, ranks) in enumerate(entries):
        below, size, distinct = int(counts[f"b{j}"]), int(counts[f"s{j}"]), int(counts[f"d{j}"])
        ok = [r for r in ranks if below < r <= below + size]
        bad = [r for r in ranks if r not in ok]
        if ok:
            # A bracket that did not shrink is retried with a narrower margin.
            widen = parent.widen / 2 if size >= parent.size else 1.0
            result.append(_Region(lo, hi, below, size, max(distinct, 1), ok, widen))
        if bad:
            again = retry.setdefault(id(parent), _Region(parent.lo, parent.hi, parent.below, parent.size,
                                                         parent.distinct, [], parent.widen * 2))
            again.ranks += bad
    return result + list(retry.values())


def _as_fraction(p) -> Fraction:
    if isinstance(p, Fraction):
        return p
    if isinstance(p, float):
        return Fraction(repr(p))
    return Fraction(p)


def fraction_to_decimal(q: Fraction) -> Decimal:
    """The exact decimal of a fraction whose denominator divides a power of ten."""
    with localcontext() as ctx:
        ctx.prec = 60
        return Decimal(q.numerator) / Decimal(q.denominator)


def _is_exact(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DecimalType, T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence, **kw) -> tuple[int, list]:
    """Linearly interpolated quantiles of the non-null values of ``col``.

    Returns ``(n, values)``.  Integer and decimal columns give exact
    ``Decimal`` values; floating columns give floats.  With no values the
    quantiles are None.
    """
    data = df.select(col).where(F.col(col).isNotNull())
    dtype = data.schema[col].dataType
    fracs = [_as_fraction(p) for p in probs]

    def wanted(n: int) -> list[int]:
        out = []
        for p in fracs:
            pos = p * (n - 1)
            lo = math.floor(pos)
            out.append(lo + 1)
            if pos != lo:
                out.append(lo + 2)
        return out if n else []

    n, at = values_at_ranks(data, [col], wanted, **kw)
    if n == 0:
        return 0, [None] * len(fracs)
    values = []
    for p in fracs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        frac = pos - lo
        a = at[lo + 1][0]
        b = at[lo + 2][0] if frac else a
        if _is_exact(dtype):
            q = Fraction(a) + (Fraction(b) - Fraction(a)) * frac
            values.append(fraction_to_decimal(q))
        else:
            values.append(float(a) + (float(b) - float(a)) * float(frac))
    return n, values


def median_of(df: DataFrame, col: str, **kw):
    """Median of the non-null values (mean of the middle two for even counts)."""
    return exact_quantiles(df, col, [Fraction(1, 2)], **kw)[1][0]


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in each column by that column's own median, as double.

    One aggregate first finds the columns that hold nulls; only those pay
    for a median.
    """
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    fills = {}
    for c in cols:
        value = F.col(c).cast("double")
        if nulls[c]:
            med = median_of(df, c)
            value = F.coalesce(value, F.lit(None if med is None else float(med)).cast("double"))
        fills[c] = value
    return df.withColumns(fills)


def iqr_fences(df: DataFrame, col: str, k=Decimal("1.5")) -> tuple:
    """``(Q1 − k·IQR, Q3 + k·IQR)`` of the non-null values of ``col``; exact for decimals."""
    _, (q1, q3) = exact_quantiles(df, col, [Fraction(1, 4), Fraction(3, 4)])
    if q1 is None:
        return None, None
    if isinstance(q1, Decimal):
        k = Decimal(str(k))
    else:
        k = float(k)
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def within(col: str, lo, hi) -> Column:
    """``lo <= col <= hi`` with literal fences; null values and missing fences give false."""
    if lo is None or hi is None:
        return F.lit(False)
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def iqr_filter(df: DataFrame, col: str, k=Decimal("1.5")) -> DataFrame:
    """Keep rows inside the ``k``·IQR fences of ``col`` (both ends kept, nulls dropped)."""
    lo, hi = iqr_fences(df, col, k)
    return df.where(within(col, lo, hi))


def quantile_edges(df: DataFrame, col: str, q: int = 5, **kw) -> list:
    """The ``q+1`` quantile edges (0 %, 1/q, …, 100 %) of ``col``.

    Raises ``ValueError`` when two edges are equal, since equal edges
    cannot split values into ``q`` buckets.
    """
    _, edges = exact_quantiles(df, col, [Fraction(i, q) for i in range(q + 1)], **kw)
    if any(e is None for e in edges):
        raise ValueError(f"no values in {col} to bucket")
    if len(set(edges)) < len(edges):
        raise ValueError(f"bucket edges of {col} are not unique: {edges}")
    return edges


def bucket_by_edges(col: str, edges: Sequence) -> Column:
    """1 + the number of inner edges strictly below the value (right-closed buckets)."""
    total = F.lit(1)
    for e in edges[1:-1]:
        total = total + F.when(F.col(col) > F.lit(e), 1).otherwise(0)
    return total.cast("int")


def rank_thresholds(n: int, q: int = 5) -> list[int]:
    """Ranks ``R_k = ⌊k(n−1)/q⌋ + 1``: ``ceil(q(r−1)/(n−1)) >= k+1`` exactly when ``r > R_k``."""
    return [(k * (n - 1)) // q + 1 for k in range(1, q)]


def rank_quantile_score(df: DataFrame, order_cols: Sequence[str], q: int = 5, **kw) -> Column:
    """Score ``max(1, ceil(q·(rank−1)/(n−1)))`` of each row's unique rank by ``order_cols``.

    Equivalent to ``1 + #{k : rank > R_k}``, so only the ``q−1`` keys at the
    threshold ranks are selected and each row is compared with them; no
    global row number is ever computed.
    """
    n, keys = values_at_ranks(df, order_cols, lambda n: rank_thresholds(n, q) if n else [], **kw)
    total = F.lit(1)
    if n:
        for r in rank_thresholds(n, q):
            total = total + F.when(lexicographic_compare(order_cols, keys[r], strict=True), 1).otherwise(0)
    return total.cast("int")


def min_max(df: DataFrame, col: str) -> tuple:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def min_max_scale(df: DataFrame, col: str) -> Column:
    """``(x − min) / (max − min)`` as double; null for a constant column."""
    lo, hi = min_max(df, col)
    if lo is None or hi == lo:
        return F.lit(None).cast("double")
    return (F.col(col).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts of ``col`` over [min, max], empty bins included.

    Bin ``b`` holds ``lo + (b−1)·w <= x < lo + b·w``; the last bin also holds
    the maximum.  A constant column uses the range ±0.5 around its value.
    Returns ``bin, bin_start, bin_end, count``.
    """
    spark = df.sparkSession
    lo, hi = min_max(df, col)
    if lo is None:
        lo, hi = 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [lo + b * width for b in range(bins)] + [hi]
    bin_no = F.lit(1)
    for e in edges[1:-1]:
        bin_no = bin_no + F.when(F.col(col).cast("double") >= F.lit(e), 1).otherwise(0)
    counted = (df.where(F.col(col).isNotNull())
               .select(bin_no.cast("int").alias("bin"))
               .groupBy("bin").count())
    frame = spark.createDataFrame(
        [(b + 1, edges[b], edges[b + 1]) for b in range(bins)],
        "bin int, bin_start double, bin_end double",
    )
    return (frame.join(counted, "bin", "left")
            .select("bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations as ``col_a, col_b, corr`` rows.

    One aggregate covers every pair.  A pair with fewer than two complete
    rows, or a constant column among them, gives null; the diagonal is 1
    where defined.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.covar_samp(x, y).alias(f"c{tag}"), F.stddev_samp(x).alias(f"sx{tag}"),
                     F.stddev_samp(y).alias(f"sy{tag}"), F.count_if(both).alias(f"n{tag}")]
            pairs.append((a, b, tag))
    stats = df.agg(*aggs)
    entries = []
    for a, b, tag in pairs:
        defined = (F.col(f"n{tag}") >= 2) & (F.col(f"sx{tag}") > 0) & (F.col(f"sy{tag}") > 0)
        if a == b:
            value = F.when(defined, F.lit(1.0))
        else:
            value = F.when(defined, F.try_divide(F.col(f"c{tag}"), F.col(f"sx{tag}") * F.col(f"sy{tag}")))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), value.alias("corr")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


def rank_first(df: DataFrame, order_cols: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a unique ascending rank 1..n in ``order_cols`` order (ties keep no particular order,
    so pass a unique tie-break column last).

    Rows are range-partitioned on the order columns and sorted inside each
    partition; the ranged rows are checkpointed so that partition contents
    stay fixed, then each row's rank is its position in its partition plus
    the rows of all earlier partitions.  Only one count per partition
    reaches the driver, never a single-task window over all rows.
    """
    spark = df.sparkSession
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (df.repartitionByRange(parts, *ordered).sortWithinPartitions(*ordered)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect()
    offsets, firsts, running = {}, {}, 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        firsts[row["_part"]] = row["first"]
        running += int(row["n"])
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    start = F.create_map(*[x for p in offsets for x in (F.lit(p), F.lit(offsets[p] - firsts[p] + 1))])
    return ranked_select(ranged, start, name)


def ranked_select(ranged: DataFrame, start: Column, name: str) -> DataFrame:
    rank = (F.col("_pos") + F.element_at(start, F.col("_part"))).cast("bigint")
    return ranged.withColumn(name, rank).drop("_part", "_pos")
