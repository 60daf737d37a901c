"""Hard negatives: rows of another label that lie nearly as close to an anchor as its own kind.

Components become whole numbers, so scores are exact.  A block of anchors meets
a block of candidates in one matrix product that handles several candidates at
once: their components, shifted to be non-negative, stand in separate fields of
one wide integer, which is multiplied once per component of an anchor; the
fields of the sum are the scores.  A double holds integers of 53 bits exactly
and multiplies fastest; components too large for that take Python's integers.

The first pass finds each anchor's positives, the second the negatives within
the share of each positive's score that is asked for.  Both keep only the best
of each block, so results stay small however many rows share a label.

Rows with a null label, a null vector, or a null or non-finite component take no
part, nor do rows without an id.  Shorter vectors count as filled up with
zeros.  Of rows that share an id, the one with the smallest label takes part,
then the one with the smallest vector.  Ties in score go to the smaller id.
Scores beyond 64 bits count as the nearest number of that size.  Other columns
are left alone, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score that a negative must reach and may not exceed.
LOWEST, HIGHEST = 30, 90
#: Rows of a block of anchors, bytes and least rows of a block of candidates, and scores held at once.
ANCHOR_ROWS, CANDIDATE_BYTES, CANDIDATE_ROWS, SCORES_AT_ONCE = 4096, 32 << 20, 8192, 1 << 22
EXACT_BITS, WIDE_FIELDS = 53, 8


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact: one row per anchor, one column per candidate."""
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    high = (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c) * anchors.shape[1]
    bits = max(1, high.bit_length())
    wide = bits > EXACT_BITS
    fields, kind = (WIDE_FIELDS, object) if wide else (EXACT_BITS // bits, np.float64)
    raised = np.zeros((-len(candidates) % fields + len(candidates), candidates.shape[1]), kind)
    raised[:len(candidates)] = candidates - low_c
    packed = sum(raised[field::fields] * (1 << bits * field) for field in range(fields))
    total = (anchors - low_a).astype(kind) @ packed.T
    total = total if wide else total.astype(np.int64)
    scores = np.empty((len(anchors), len(raised)), total.dtype)
    for field in range(fields):
        scores[:, field::fields] = (total >> bits * field) & ((1 << bits) - 1)
    sums = [vectors.astype(total.dtype).sum(axis=1) for vectors in (anchors, candidates)]
    return scores[:, :len(candidates)] + low_c * sums[0][:, None] + low_a * sums[1] - low_a * low_c * anchors.shape[1]


@dataclass(frozen=True)
class Block:
    """Rows of one block in the order of their ids, their components as whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(table: pa.Table, width: int) -> "Block":
        lists = table["embedding"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.empty(0, np.int64)
        vectors = np.zeros((len(lists), width))
        vectors[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if np.abs(vectors).max(initial=0) < 2 ** EXACT_BITS:
            vectors = vectors.astype(np.int64)
        else:
            vectors = np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort([labels, ids])
        if (np.diff(ids[order]) == 0).any():
            order = np.array(sorted(order, key=lambda at: (ids[at], labels[at], tuple(vectors[at]))))
            order = order[np.r_[True, np.diff(ids[order]) != 0]]
        return Block(ids[order], labels[order], vectors[order])


def ranking_keys(anchors: Block, candidates: Block, same: bool) -> Iterator[tuple[int, np.ndarray, int]]:
    """For some anchors at a time: the first one's place, keys of all candidates, and a key below all that count.

    Keys order candidates by score, then by smaller id.  Those with another label
    than the anchor (or, unless ``same``, with its own) have the lowest key.
    """
    count = len(candidates.ids)
    step = max(1, SCORES_AT_ONCE // max(1, count))
    for first in range(0, len(anchors.ids) if count else 0, step):
        part = slice(first, first + step)
        scores = packed_scores(anchors.vectors[part], candidates.vectors)
        if max(-int(scores.min()), int(scores.max())) * count >= 1 << 62:
            scores = np.clip(scores.astype(object), -1 << 63, (1 << 63) - 1)
        lowest = int(scores.min()) * count - 1
        fitting = (anchors.labels[part, None] == candidates.labels) == same
        if same:
            fitting &= anchors.ids[part, None] != candidates.ids
        yield first, np.where(fitting, scores * count + np.arange(count)[::-1], lowest), lowest


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)


def best_positives(anchor_rows: pa.Table, candidate_rows: pa.Table, width: int, keep: int) -> pa.Table:
    """The best candidates of one block that have the anchor's label."""
    anchors, candidates, found = Block.of(anchor_rows, width), Block.of(candidate_rows, width), []
    count = len(candidates.ids)
    for first, keys, lowest in ranking_keys(anchors, candidates, same=True):
        best = np.partition(keys, max(0, count - keep), axis=1)[:, max(0, count - keep):]
        for anchor, row in zip(anchors.ids[first:], best.tolist()):
            found += [(anchor, candidates.ids[count - 1 - key % count], key // count) for key in row if key > lowest]
    return as_table(found, ["anchor_id", "positive_id", "positive_score"])


def best_negatives(anchor_rows: pa.Table, candidate_rows: pa.Table, width: int, keep: int, lowest_share: int, highest_share: int) -> pa.Table:
    """The best candidates of one block that have another label and the asked share of a positive's score."""
    anchors, candidates, found = Block.of(anchor_rows, width), Block.of(candidate_rows, width), []
    positives = dict(zip(anchor_rows["vec_id"].to_pylist(), anchor_rows["positives"].to_pylist()))
    count = len(candidates.ids)
    for first, keys, lowest in ranking_keys(anchors, candidates, same=False):
        keys.sort(axis=1)
        for anchor, row in zip(anchors.ids[first:].tolist(), keys):
            for positive in positives[anchor]:
                score = positive["positive_score"]
                least, most = -(-lowest_share * score // 100), highest_share * score // 100
                end = np.searchsorted(row, most * count + count - 1, side="right")
                for key in row[max(0, end - keep):end].tolist():
                    if key >= least * count and key > lowest:
                        found.append((anchor, positive["positive_id"], candidates.ids[count - 1 - key % count], score, key // count))
    return as_table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def first_rows(found: DataFrame, group: list[str], score: str, near: str, keep: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), near)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_share: int = LOWEST, highest_share: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best rows of other labels.

    A negative's score lies between ``lowest_share`` and ``highest_share`` percent of the positive's.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding",
                          is_anchor.alias("is_anchor")).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    count, anchor_count, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))).first()
    width = width or 0
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(count * width * 8 // CANDIDATE_BYTES, min(count // CANDIDATE_ROWS, cores)) + 1
    anchor_blocks = anchor_count // ANCHOR_ROWS + 1
    row, block, anchor_block = ["vec_id", "label", "embedding"], F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    anchors = rows.where("is_anchor").select(*[F.col(name).alias(name) for name in row], anchor_block.alias("anchor_block"))
    candidates = rows.select(*row, block.alias("block"), every(anchor_blocks).alias("anchor_block")).groupBy("anchor_block", "block")

    def meet(asked: DataFrame, compare, columns: str) -> DataFrame:
        return asked.withColumn("block", every(blocks)).groupBy("anchor_block", "block").cogroup(candidates).applyInArrow(compare, columns)

    near = meet(anchors, lambda asked, stored: best_positives(asked, stored, width, positives),
                "anchor_id long, positive_id long, positive_score long")
    own = first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = anchors.join(own, F.col("vec_id") == F.col("anchor_id")).select(*row, "positives", "anchor_block")
    far = meet(asked, lambda asked, stored: best_negatives(asked, stored, width, negatives, lowest_share, highest_share),
               "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_rows(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
