"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z.  The index
works on 64-bit keys of the texts:

1. A directory maps leading key bits to buckets.  It starts with one bucket and
   doubles wherever a bucket holds more than its capacity, so dense key ranges
   get more buckets.
2. Tasks first merge the equal texts of a batch, so that a text with very many
   copies arrives once per batch, and send the rest to the bucket's owner task.
3. The owner reads its key range in order, chains texts that share a key,
   compares their bytes, and writes one entry per distinct text to the index.
4. Documents look their entry up by key and digest.

A null text counts as empty.  Rows without an id take part in their group and
are never the one that stays while another has an id.  Rows that repeat both id
and text are judged alike.  Columns other than the id and the text are left
alone, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import ascii_lower, prepare_workers, read_table
from marketlens.session import new_run_dir

BUCKET_ROWS = 50_000
ENTRY = "key long, chain int, sha256 string, keep_id long, group_size long"


def text_columns(text: Column) -> tuple[Column, Column]:
    """The text as compared, and its 64-bit key."""
    plain = ascii_lower(F.coalesce(text, F.lit("")))
    return plain, F.xxhash64(plain)


def build_directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> list[int]:
    """Lowest key of each bucket, ascending, with no more than ``bucket_rows`` rows in a bucket where splitting helps.

    Counts come from Spark for twice as many leading bits as the average
    needs; the driver sees a few numbers per bucket.
    """
    bits = min(40, 2 + (keys.count() // bucket_rows + 1).bit_length())
    counts = {row[0]: row[1] for row in keys.groupBy(F.shiftright("key", 64 - bits)).count().collect()}
    levels = [counts]  # rows of each prefix, from the longest prefixes to the shortest
    for _ in range(bits - 1):
        shorter: dict[int, int] = {}
        for prefix, rows in levels[-1].items():
            shorter[prefix >> 1] = shorter.get(prefix >> 1, 0) + rows
        levels.append(shorter)
    starts, open_buckets = [], [(bits - 1, -1), (bits - 1, 0)]  # signed keys: their first bit splits -1 from 0
    while open_buckets:
        level, prefix = open_buckets.pop()
        if level and levels[level].get(prefix, 0) > bucket_rows:
            open_buckets += [(level - 1, 2 * prefix), (level - 1, 2 * prefix + 1)]
        else:
            starts.append(prefix << (64 - bits + level))
    return sorted(starts)


def merge_copies(batches: Iterator[pa.RecordBatch], starts: list[int]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch: its bucket, its largest id and how many rows have it."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["key", "plain"], use_threads=False).aggregate(
            [("doc_id", "max"), ("plain", "count")])
        bucket = np.searchsorted(np.array(starts), merged["key"].to_numpy(), side="right")
        yield from pa.table({"bucket": pa.array(bucket, pa.int32()), "key": merged["key"], "plain": merged["plain"],
                             "keep_id": merged["doc_id_max"], "group_size": merged["plain_count"]}).to_batches()


def chain_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of rows that come in key order: equal texts join their entry, others lengthen the key's chain."""
    names = ["key", "chain", "sha256", "keep_id", "group_size"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    current, chain, closed = None, [], []

    def close() -> None:
        closed.extend((current, at, sha, keep, size) for at, (_, sha, keep, size) in enumerate(chain))

    def entries() -> pa.RecordBatch:
        columns = list(zip(*closed)) or [()] * 5
        closed.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for key, text, sha, keep, size in zip(*(column.to_pylist() for column in batch.columns)):
            if key != current:
                close()
                current, chain = key, []
            for entry in chain:
                if entry[0] == text:
                    entry[2] = keep if entry[2] is None else entry[2] if keep is None else max(keep, entry[2])
                    entry[3] += size
                    break
            else:
                chain.append([text, sha, keep, size])
        yield entries()
    close()
    yield entries()


def build_index(docs: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the index of all texts to ``path`` and return it: one entry per distinct text."""
    plain, key = text_columns(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain.alias("plain")).withColumn("key", F.xxhash64("plain"))
    starts = build_directory(docs.select(key.alias("key")), bucket_rows)

    merged = texts.mapInArrow(lambda batches: merge_copies(batches, starts),
                              "bucket int, key long, plain string, keep_id long, group_size long")
    owned = (merged.repartition(len(starts), "bucket").sortWithinPartitions("key")
             .select("key", "plain", F.sha2("plain", 256).alias("sha256"), "keep_id", "group_size"))
    owned.mapInArrow(chain_entries, ENTRY).write.parquet(path)
    return docs.sparkSession.read.schema(ENTRY).parquet(path)


def find_copies(docs: DataFrame, index_path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every document with the one of its group of equal texts that stays, the one with the largest id."""
    index = build_index(docs, index_path, bucket_rows)
    plain, _ = text_columns(F.col("text"))
    keyed = docs.select("doc_id", plain.alias("plain")).select(
        "doc_id", F.xxhash64("plain").alias("key"), F.sha2("plain", 256).alias("sha256"))
    return keyed.join(index, ["key", "sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which row of its equal texts stays, how many there are and whether it is this one."""
    prepare_workers(spark)
    return find_copies(read_table(spark, folder, "documents"), new_run_dir(spark, "text-index"))
