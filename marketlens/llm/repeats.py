"""Repeated passages: a distributed suffix array over content-chosen regions.

Among the 20-byte strings of a 50-byte passage, the one with the smallest hash
is its anchor, so a passage that occurs in two documents has the same anchor in
both.  Consecutive passages with one anchor form a region.

1. Every document names its anchors; those of only one document are forgotten.
2. For the others, documents give the bytes of the anchor's regions.
3. Regions with the same anchor meet in one task, in sorted order.  Equal ones
   are settled as they pass.  The suffixes of those that differ form an enhanced
   suffix array; a scan with a stack turns its common prefixes into a tree of
   intervals, and intervals whose occurrences are preceded by different bytes
   are the maximal repeats, given with all their occurrences.
4. Each document removes what its passages share with smaller ids.

Anchors that a sample of the documents shows to be crowded would fill a task.
Their regions are spread instead: Spark finds the smallest id of each distinct
region and then of each distinct passage, and joins these back to the regions.

Anchors and regions are dealt out by hash in a few parts for each of Spark's
shuffle partitions, and travel as compressed columns, which takes a fraction of
the space that rows would.

Matches never run across documents.  A null text counts as empty; passages are
judged by ids, so rows without an id are left whole and rows that share an id
are no repeats of each other.  Other columns are left alone, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import new_run_dir

PASSAGE, ANCHOR = 50, 20
MARGIN = PASSAGE - ANCHOR
FACTOR = 0x9E3779B97F4A7C15
#: Bits of an anchor's number.  Strings that share one are only looked at together, which costs time and changes nothing.
ANCHOR_BITS = 40
SCAN_REGIONS, BLOCK_SUFFIXES = 10_000, 20_000
PARTS_PER_PARTITION = 4
#: Anchors with more regions are crowded; they are looked for in one of so many documents.
CROWDED_REGIONS, SAMPLED_ONE_IN = 50_000, 1000
#: Column that holds what is kept of a text; no table has one of that name.
REST = "rest of the text"


def regions(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and number of passages of each region of a text."""
    if len(text) < PASSAGE:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    hashes, width, factor = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1, FACTOR
    powers = {1: hashes}
    while 2 * width <= ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2 ** 64
        powers[width] = hashes
    total, done = powers[width], width
    for part in sorted(powers, reverse=True)[1:]:
        if done + part <= ANCHOR:
            size = len(text) - done - part + 1
            total = total[:size] * np.uint64(pow(FACTOR, part, 2 ** 64)) + powers[part][done:done + size]
            done += part
    total = (total ^ total >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(29)
    lowest = slide(total, MARGIN + 1, np.minimum)
    starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    sizes = np.diff(np.r_[starts, len(lowest)])
    pieces = -(-sizes // (MARGIN + 1))  # repetitive texts: long regions are cut
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + nth * (MARGIN + 1)
    # the lowest hashes crowd near zero; multiplied, they spread evenly over the parts
    anchors = lowest[starts] * np.uint64(FACTOR) >> np.uint64(64 - ANCHOR_BITS)
    return anchors, starts, np.minimum(MARGIN + 1, np.repeat(sizes, pieces) - nth * (MARGIN + 1))


def slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The smallest or largest value of each window."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def packed_numbers(*columns: np.ndarray) -> bytes:
    """Equally long columns of 64-bit numbers as compressed bytes.

    All first bytes stand together, then all second ones and so on: most of
    them are alike, so this takes about half the space of whole numbers.
    """
    places = np.concatenate([np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T for column in columns])
    return len(columns[0]).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def unpacked_numbers(data: bytes, columns: int) -> np.ndarray:
    """The columns given to :func:`packed_numbers`, as rows of an array of long."""
    count = int.from_bytes(data[:8], "little")
    places = np.frombuffer(pa.decompress(data[8:], 8 * columns * count, "zstd"), dtype=np.uint8).reshape(columns, 8, count)
    return np.ascontiguousarray(places.transpose(0, 2, 1)).view(np.int64).reshape(columns, count)


def packed_regions(anchors: np.ndarray, docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> bytes:
    """Regions in order of anchor as compressed bytes."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    numbers = packed_numbers(np.diff(anchors, prepend=np.uint64(0)), docs, starts, sizes)
    return len(numbers).to_bytes(8, "little") + numbers + pa.compress(b"".join(texts), "zstd", asbytes=True)


def unpacked_regions(data: bytes) -> pa.Table:
    """The regions given to :func:`packed_regions`."""
    split = 8 + int.from_bytes(data[:8], "little")
    steps, docs, starts, sizes = unpacked_numbers(data[8:split], 4)
    ends = pa.py_buffer(np.cumsum(np.r_[0, sizes]).astype(np.int32))
    texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends, pa.decompress(data[split:], int(sizes.sum()), "zstd")])
    return pa.table({"anchor": np.cumsum(steps), "doc_id": docs, "start": starts, "bytes": texts})


def deal(anchors: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The part that each run of sorted anchors belongs to."""
    owner = (anchors * np.uint64(parts) >> np.uint64(ANCHOR_BITS)).astype(np.int64)
    bounds = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True][:len(owner) + 1]) if len(owner) else []
    for first, last in zip(bounds[:-1], bounds[1:]):
        yield int(owner[first]), slice(first, last)


def dealt(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "packed"])


def name_anchors(batches: Iterator[pa.RecordBatch], parts: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The anchors of a batch of documents but the crowded ones, as steps from one to the next, with the document that has them."""
    for batch in batches:
        found = [np.setdiff1d(regions((text or "").encode("utf-8", "replace"))[0], crowded) for text in batch[1].to_pylist()]
        anchors = np.concatenate([np.empty(0, dtype=np.uint64), *found])
        docs = np.repeat(np.asarray(batch[0], dtype=np.int64), [len(f) for f in found])
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        yield dealt([(part, packed_numbers(np.diff(anchors[own], prepend=np.uint64(0)), docs[own]))
                     for part, own in deal(anchors, parts)])


def shared_anchors(tables: pa.Table) -> pa.Table:
    """The documents of one part that have anchors in common with others, with those anchors."""
    named = [unpacked_numbers(data.as_py(), 2) for data in tables["packed"]]
    anchors, docs = np.concatenate([np.cumsum(steps) for steps, _ in named]), np.concatenate([own for _, own in named])
    order = np.argsort(anchors, kind="stable")
    anchors, docs = anchors[order], docs[order]
    same = np.r_[False, anchors[1:] == anchors[:-1], False]
    common = same[1:] | same[:-1]
    anchors, docs = anchors[common], docs[common]
    order = np.argsort(docs, kind="stable")
    return pa.table({"doc_id": docs[order], "anchor": anchors[order]})


def give_regions(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The regions of the wanted anchors of each document."""
    for batch in batches:
        columns = [[], [], [], []]
        for doc_id, text, wanted in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            if wanted.is_valid:
                text = text.encode("utf-8", "replace")
                anchors, starts, sizes = regions(text)
                keep = np.isin(anchors, np.asarray(wanted.values).view(np.uint64))
                starts, ends = starts[keep], starts[keep] + sizes[keep] + PASSAGE - 1
                for column, values in zip(columns, (anchors[keep], np.full(len(starts), doc_id), starts)):
                    column.append(values)
                columns[3] += [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        if not columns[3]:
            continue
        anchors = np.concatenate(columns[0])
        order = np.argsort(anchors, kind="stable")
        anchors, docs, starts = anchors[order], np.concatenate(columns[1])[order], np.concatenate(columns[2])[order]
        texts = [columns[3][at] for at in order.tolist()]
        yield dealt([(part, packed_regions(anchors[own], docs[own], starts[own], texts[own])) for part, own in deal(anchors, parts)])


def repeated_suffixes(flat: np.ndarray, places: np.ndarray, groups: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes, as row numbers, whose first ``shortest`` bytes another one of their group has too, and the number of each such passage."""
    words = np.ndarray((len(flat) - 7,), dtype="<u8", buffer=flat.data, strides=(1,))
    keys = groups.astype(np.uint64)
    for at in (*range(0, shortest - 8, 8), shortest - 8):
        keys = keys * np.uint64(FACTOR) + words[places + at]
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys, kind="stable")
    same = np.r_[False, keys[order[1:]] == keys[order[:-1]], False]
    order, first = order[same[1:] | same[:-1]], ~same[:-1][same[1:] | same[:-1]]
    return order, np.cumsum(first)


def maximal_repeats(strings: list[bytes], groups: np.ndarray, shortest: int = PASSAGE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, string numbers and offsets of each maximal repeat among strings of the same group.

    The suffix array holds the suffixes that share at least ``shortest`` bytes
    with another; it is built and scanned in blocks that no repeat crosses.
    """
    lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    counts = np.maximum(0, lengths - shortest + 1)
    owner = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    if len(owner) < 2:
        return
    width = int(lengths.max())
    flat = np.frombuffer(b"".join([*strings, bytes(width + 8)]), dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    chosen, passage = repeated_suffixes(flat, starts[owner] + offset, np.asarray(groups)[owner], shortest)
    owner, offset = owner[chosen], offset[chosen]
    bounds = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1], True]) if len(passage) else np.array([0])
    first = 0
    while first < len(passage):
        last = bounds[max(np.searchsorted(bounds, first + BLOCK_SUFFIXES, side="right") - 1, np.searchsorted(bounds, first, side="right"))]
        own = slice(first, last)
        yield from scan_block(flat, starts, lengths, owner[own], offset[own], passage[own], width, shortest)
        first = last


def scan_block(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray, offset: np.ndarray,
               passage: np.ndarray, width: int, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats among the suffixes of one block."""
    remaining = lengths[owner] - offset
    suffixes = flat[(starts[owner] + offset)[:, None] + np.arange(width)]
    suffixes[np.arange(width) >= remaining[:, None]] = 0
    keyed = np.concatenate([passage.astype(">u4")[:, None].view(np.uint8).reshape(-1, 4), suffixes], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{width + 4}").ravel(), kind="stable")
    owner, offset, keyed, remaining = owner[order], offset[order], keyed[order], remaining[order]
    differs = keyed[1:] != keyed[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width + 4) - 4
    common = np.minimum(common, np.minimum(remaining[1:], remaining[:-1]))
    before = np.where(offset > 0, flat[starts[owner] + offset - 1].astype(np.int64), -1 - owner)  # none: differs from all others
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    stack: list[tuple[int, int]] = []  # depth and first suffix of the open intervals
    for at, depth in enumerate([*np.where(common >= shortest, common, 0).tolist(), 0]):
        start = at
        while stack and stack[-1][0] > depth:
            length, start = stack.pop()
            if changes[start] != changes[at]:
                yield length, owner[start:at + 1], offset[start:at + 1]
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


class RegionScan:
    """Takes regions in order of anchor, bytes and document, and finds what smaller ids have too."""

    def __init__(self):
        self.groups, self.kept = 0, []  # kept: differing regions as (group, bytes, document, starts)
        self.found, self.settled = [], []  # documents, starts and ends of repeats, one by one and as arrays
        self.anchor = self.bytes = None

    def add(self, anchor: int, text: bytes, doc: int, start: int) -> None:
        if anchor != self.anchor:
            if len(self.kept) >= SCAN_REGIONS:
                self.settle()
            self.groups, self.anchor, self.bytes = self.groups + 1, anchor, None
        if text != self.bytes:
            self.bytes = text
            self.kept.append((self.groups, text, doc, [start]))
        elif doc == self.kept[-1][2]:
            self.kept[-1][3].append(start)
        else:
            self.found.append((doc, start, start + len(text)))

    def settle(self) -> None:
        """Find the repeats among regions of one anchor that differ."""
        sizes = np.bincount([k[0] for k in self.kept], minlength=1)
        mixed = [k for k in self.kept if sizes[k[0]] > 1]
        docs = np.array([k[2] for k in mixed], dtype=np.int64)
        places = np.fromiter((len(k[3]) for k in mixed), dtype=np.int64, count=len(mixed))
        starts = np.array([start for k in mixed for start in k[3]], dtype=np.int64)
        first = np.cumsum(places) - places
        reach = np.zeros((len(mixed), MARGIN + 1), dtype=np.uint8)  # longest repeat from each place of each region
        for length, owners, offsets in maximal_repeats([k[1] for k in mixed], np.array([k[0] for k in mixed], dtype=np.int64)):
            later = docs[owners] > docs[owners].min()
            at = owners[later], offsets[later]
            reach[at] = np.maximum(reach[at], length)
        owners, offsets = np.nonzero(reach)
        times = places[owners]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        begins = starts[np.repeat(first[owners], times) + nth] + np.repeat(offsets, times)
        self.settled.append(merge_spans(np.column_stack(
            [np.repeat(docs[owners], times), begins, begins + np.repeat(reach[owners, offsets], times)])))
        self.groups, self.kept = 0, []

    def spans(self) -> np.ndarray:
        """What was found since the last call: rows of document, start and end, without overlaps."""
        found = merge_spans(np.concatenate([np.array(self.found, dtype=np.int64).reshape(-1, 3), *self.settled]))
        self.found, self.settled = [], []
        return found


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Join the spans of a document that overlap or touch."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if not len(spans):
        return spans
    number = np.cumsum(np.r_[0, spans[1:, 0] != spans[:-1, 0]])
    shift = number * (int(spans[:, 2].max()) + 1)  # later documents lie behind earlier ones
    reach = np.maximum.accumulate(spans[:, 2] + shift)
    opens = np.flatnonzero(np.r_[True, spans[1:, 1] + shift[1:] > reach[:-1]])
    last = np.r_[opens[1:], len(spans)] - 1
    return np.column_stack([spans[opens, 0], spans[opens, 1], reach[last] - shift[last]])


def scan_regions(tables: pa.Table) -> pa.Table:
    """Spans of documents that repeat what a smaller id has, found in the regions of one part."""
    table = pa.concat_tables(unpacked_regions(data.as_py()) for data in tables["packed"]).sort_by([(name, "ascending") for name in ("anchor", "bytes", "doc_id")])
    scan, found = RegionScan(), []
    for batch in table.to_batches(max_chunksize=20_000):
        for row in zip(*(batch[name].to_pylist() for name in ("anchor", "bytes", "doc_id", "start"))):
            scan.add(*row)
        found.append(scan.spans())
    scan.settle()
    return pa.table(list(merge_spans(np.concatenate([*found, scan.spans()])).T.copy()), names=["doc_id", "start", "end"])


def cut(text: Column, spans: Column, as_text: bool = False) -> Column:
    """What is left of a text outside the spans, the bytes it had and how many runs were removed.

    ``kept`` is binary, or with ``as_text`` a string without the characters that lost a part.
    """

    @F.arrow_udf(f"struct<kept: {'string' if as_text else 'binary'}, n_bytes: long, n_spans: long>")
    def of(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, sizes, runs = [], [], []
        for text, own in zip(texts.to_pylist(), removed.to_pylist()):
            text, rest, done, count = (text or "").encode("utf-8", "replace"), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in own or ()):
                if start > done or not count:
                    rest.append(text[done:start])
                    count += 1
                done = max(done, end)
            kept.append(b"".join([*rest, text[done:]]))
            if as_text:
                kept[-1] = kept[-1].decode("utf-8", "ignore")
            sizes.append(len(text))
            runs.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(sizes, pa.int64()), pa.array(runs, pa.int64())],
                                          names=["kept", "n_bytes", "n_spans"])

    # called non-deterministic so that a filter on the result doesn't cut every text a second time
    return of.asNondeterministic()(text, spans)


def crowded_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that have more than about ``CROWDED_REGIONS`` regions, judged by a hash-chosen sample."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [regions((text or "").encode("utf-8", "replace"))[0] for text in batch[0].to_pylist()]
            yield pa.record_batch([np.concatenate([np.empty(0, dtype=np.uint64), *found]).view(np.int64)], names=["anchor"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED_ONE_IN)) == 0).select("text")
    counts = sample.mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    many = counts.where(F.col("count") >= max(2, CROWDED_REGIONS // (2 * SAMPLED_ONE_IN))).select("anchor").toArrow()
    return many["anchor"].to_numpy().view(np.uint64)


def written(rows: DataFrame) -> DataFrame:
    """The same rows, read back from shared files, so that Spark can split joins with keys that very many have."""
    path = new_run_dir(rows.sparkSession, "passages")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def crowded_spans(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Spans of documents that repeat what a smaller id has, found in the regions of crowded anchors."""

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                text = (text or "").encode("utf-8", "replace")
                anchors, starts, sizes = regions(text)
                keep = np.isin(anchors, crowded)
                rows += [(doc_id, start, text[start:start + size + PASSAGE - 1]) for start, size in zip(starts[keep].tolist(), sizes[keep].tolist())]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "bytes"])

    given = texts.mapInArrow(give, "doc_id long, start long, bytes binary")
    places = F.sequence(F.lit(1), F.octet_length("bytes") - (PASSAGE - 1))
    passages = given.groupBy("bytes").agg(F.min("doc_id").alias("first")).select(
        "bytes", "first", F.posexplode(F.transform(places, lambda at: F.substring(F.col("bytes"), at, F.lit(PASSAGE)))).alias("at", "passage"))
    least = written(passages.groupBy("passage").agg(F.min("first").alias("least")))
    known = written(passages.join(least, "passage").groupBy("bytes").agg(F.collect_list(F.struct("at", "least")).alias("passages")))
    repeated = F.filter("passages", lambda passage: passage.least < F.col("doc_id"))
    return given.join(known, "bytes").select("doc_id", "start", F.explode(repeated).alias("passage")).select(
        "doc_id", (F.col("start") + F.col("passage.at")).alias("start"), (F.col("start") + F.col("passage.at") + PASSAGE).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document with any: the spans that it shares with smaller ids (``spans``, in bytes; they may overlap)."""
    parts = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    with_id = texts.where("doc_id is not null")
    crowded = crowded_anchors(with_id)
    named = with_id.mapInArrow(lambda batches: name_anchors(batches, parts, crowded), "part int, packed binary")
    wanted = (named.groupBy("part").applyInArrow(shared_anchors, "doc_id long, anchor long")
              .groupBy(F.col("doc_id").alias("wanted_by")).agg(F.collect_list("anchor").alias("anchors")))
    # a left join, like the one that removes the spans, so that Spark shuffles the texts once for both
    given = texts.join(wanted, texts["doc_id"] == wanted["wanted_by"], "left").select("doc_id", "text", "anchors")
    spans = (given.mapInArrow(lambda batches: give_regions(batches, parts), "part int, packed binary")
             .groupBy("part").applyInArrow(scan_regions, "doc_id long, start long, end long"))
    if len(crowded):
        spans = spans.union(crowded_spans(with_id, crowded))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """All documents with ``REST``: what is kept of each text, the bytes it had and the number of removed runs."""
    spans = repeated_spans(docs)
    joined = docs.join(spans, docs["doc_id"] == spans["doc_id"], "left")
    return joined.select(*[docs[name] for name in docs.columns], cut(docs["text"], spans["spans"], as_text).alias(REST))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that a smaller id has too."""
    prepare_workers(spark)
    left, rest = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text")), F.col(REST)
    return left.select("doc_id", rest["n_bytes"].alias("n_bytes"), (rest["n_bytes"] - F.octet_length(rest["kept"])).alias("n_removed"),
                       rest["n_spans"].alias("n_spans"), F.sha2(rest["kept"], 256).alias("kept_sha256"))
