"""Near-duplicate texts: banded MinHash with exact verification.

Texts are sets of five-word shingles; two texts are linked when the Jaccard
similarity of their sets is 0.8 or more.

1. Documents with equal sets are one text with a size.  Each text gets a
   MinHash signature, cut into bands of one length: the longest with which a
   pair at the limit of similarity still agrees in some band with the target
   recall.  Texts that agree in a band stand in one node of it.
2. A node is named by its smallest text, its hub.  The texts of a hub are
   compared with each other exactly, in blocks of bounded size, by products of
   presence matrices.  A pair that meets under several hubs counts under the
   smallest.
3. Blocks give back, for each text, how many documents it is linked to and one
   link that keeps its class connected; pairs are never written out.

Words are runs of letters and digits, with A-Z in lower case.  A text of one to
four words is one shingle; a null text and one without words is linked to
nothing.  Rows that repeat both id and text count as copies of each other.
Columns other than the id and the text are left alone; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import shared_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, LONGEST_BAND, RECALL = 20, 8, 0.999
BLOCK_TEXTS = 512
#: A-Z in lower case; everything in ASCII that is neither letter nor digit as a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def band_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest band in which a pair of that similarity still agrees often enough."""
    for length in range(LONGEST_BAND, 1, -1):
        if 1 - (1 - similarity ** length) ** BANDS >= recall:
            return length
    return 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(letters)) - np.repeat(starts, lengths)).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix(letters + (place << np.uint64(8))), starts))
    width = min(SHINGLE_WORDS, len(hashes))
    rows = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for word in range(width):
        rows = rows * FACTOR + hashes[word:word + len(rows)]
    return np.unique(mix(rows))


def signature(grams: np.ndarray, length: int) -> np.ndarray:
    """For each band, a hash of its ``length`` MinHash values."""
    seeds = mix(np.arange(1, BANDS * length + 1, dtype=np.uint64) * FACTOR)
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max)
    for first in range(0, len(grams), 2048):
        part = grams[first:first + 2048, None] ^ seeds
        part *= FACTOR
        part ^= part >> np.uint64(32)
        part *= FACTOR
        np.minimum(lowest, part.min(axis=0), out=lowest)
    bands = np.zeros(BANDS, dtype=np.uint64)
    for value in lowest.reshape(BANDS, length).T:
        bands = mix(bands * FACTOR + value)
    return bands


def sketch(text: Column) -> Column:
    """Struct of a digest of the shingle set (null if empty) and the text's node in each band."""
    length = band_length()

    @F.arrow_udf("struct<same: binary, nodes: array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        same, nodes = [], []
        for text in texts.to_pylist():
            grams = shingles(text)
            same.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            nodes.append(signature(grams, length).view(np.int64) if len(grams) else None)
        return pa.StructArray.from_arrays([pa.array(same, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))], names=["same", "nodes"])

    return of(text)


def shingle_set(text: Column) -> Column:
    """The shingle hashes of a text as packed 64-bit integers."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text).tobytes() for text in texts.to_pylist()], pa.binary())

    return of(text)


def shared(left: list[np.ndarray], right: list[np.ndarray], at_once: int = 8192) -> np.ndarray:
    """How many members each left set shares with each right set."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    common = np.intersect1d(*(np.unique(values) for values, _ in sides), assume_unique=True)
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    placed = []
    for values, rows in sides:
        at = np.searchsorted(common, values)
        found = at < len(common)
        found[found] = common[at[found]] == values[found]
        order = np.argsort(at[found], kind="stable")
        placed.append((at[found][order], rows[found][order]))
    for first in range(0, len(common), at_once):
        present = []
        for (at, rows), size in zip(placed, total.shape):
            some = slice(*np.searchsorted(at, [first, first + at_once]))
            matrix = np.zeros((size, min(at_once, len(common) - first)), dtype=np.float32)
            matrix[rows[some], at[some] - first] = 1
            present.append(matrix)
        total += present[0] @ present[1].T
    return total


def link_block(key: tuple, texts: pa.Table) -> pa.Table:
    """Links between the texts of two blocks of a hub, or within one: per text the linked documents and a class-mate."""
    hub, first, second = (part.as_py() for part in key)
    ids, sizes, blocks = (texts[name].to_numpy() for name in ("text_id", "size", "own_block"))
    sets = [np.frombuffer(s, dtype=np.uint64) for s in texts["grams"].to_pylist()]
    hubs = [np.array([h for h in own if h < hub], dtype=np.int64) for own in texts["hubs"].to_pylist()]
    left, right = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    pick = lambda values, rows: [values[i] for i in rows]
    linked = np.zeros((len(left), len(right)), dtype=bool)
    if len(left) and len(right):
        both = shared(pick(sets, left), pick(sets, right))
        lengths = np.array([len(s) for s in sets], dtype=np.float64)
        linked = both >= SIMILARITY * (lengths[left][:, None] + lengths[right][None] - both) - 1e-6
        linked &= shared(pick(hubs, left), pick(hubs, right)) == 0  # else a smaller hub has the pair
        if first == second:
            np.fill_diagonal(linked, False)
    counts = np.zeros(len(ids), dtype=np.int64)
    counts[left] = linked @ sizes[right]
    if first != second:
        counts[right] = sizes[left] @ linked
    order = np.argsort(ids)
    rank = np.empty(len(ids), dtype=np.int64)
    rank[order] = np.arange(len(ids))
    root = rank.copy()
    while linked.any():  # the smallest class-mate spreads over the links
        before = root.copy()
        np.minimum.at(root, left, np.where(linked, root[right][None], len(ids)).min(axis=1))
        np.minimum.at(root, right, np.where(linked, root[left][:, None], len(ids)).min(axis=0))
        if (root == before).all():
            break
    has = counts > 0
    return pa.table({"text_id": ids[has], "mate": ids[order][root[has]], "links": counts[has]})


def connect(links: DataFrame) -> DataFrame:
    """Smallest member (``class_id``) of each connected class, for every ``text_id`` that has a ``mate``.

    Each round hangs the neighbours of every node on the smallest of them,
    first the larger and then the smaller ones, until all hang on one.
    """
    edges = links.select(F.greatest("text_id", "mate").alias("a"), F.least("text_id", "mate").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("class_id"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = (small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select(F.col("b"), "m"))
                 .distinct().checkpoint())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its class of near duplicates and the number of documents that it is linked to.

    ``class_id`` is the smallest id in the class, that of the document itself
    if it has no link.
    """
    sketches = docs.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.same", "s.nodes").checkpoint()
    texts = sketches.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("size"), F.first("nodes").alias("nodes"))
    standing = texts.select("text_id", "size", F.posexplode("nodes").alias("band", "node"))
    hubs = standing.groupBy("band", "node").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = standing.join(hubs, ["band", "node"]).groupBy("text_id", "size").agg(F.collect_set("hub").alias("hubs")).checkpoint()
    blocks = members.select(F.explode("hubs").alias("hub")).groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))

    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    placed = (docs.select(F.col("doc_id").alias("text_id"), "text").join(members, "text_id").dropDuplicates(["text_id"])
              .select("text_id", "size", "hubs", shingle_set(F.col("text")).alias("grams"))
              .withColumn("hub", F.explode("hubs")).join(blocks, "hub").withColumn("own_block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("hub", F.least("own_block", "other").alias("first"), F.greatest("own_block", "other").alias("second"),
                      "text_id", "size", "hubs", "own_block", "grams"))
    links = placed.groupBy("hub", "first", "second").applyInArrow(link_block, "text_id long, mate long, links long").checkpoint()
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    known = (texts.select("same", "text_id", "size").join(counts, "text_id", "left").join(connect(links), "text_id", "left")
             .select("same", F.coalesce("class_id", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return sketches.join(known, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    prepare_workers(spark)
    shared_dir(spark)
    return near_duplicates(read_table(spark, folder, "documents"))
