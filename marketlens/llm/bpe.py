"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

A worker collects the words of a batch of texts that it has not met before,
lays their bytes out in one array and keeps an inverted index from each
mergeable pair (named by the rank of its merged token) to the places where it
stands.  Merges are then replayed in rank order over all those words at once;
a merge touches only its two neighbours.  Encoded words are remembered, up to
a fixed number, so that frequent words are replayed once.

Encoding and decoding are column functions: a null text counts as empty and
gives no ids, every other column of the table is left alone, and an empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table

#: Words of the public GPT-2 vocabulary; \s is written as the Unicode property that the rank files assume.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A word never runs across a space that stands before a visible character.
CHUNKS = regex.compile(r"(?= \S)(?<!^)")
REMEMBERED_WORDS = 600_000
#: Ranks below this are merged at all their places at once, the others place by place.
FREQUENT = 2_000
NO_MERGE, TAKEN = 1 << 30, -2
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class MergeReplay:
    """Byte-pair encoding of many words at once, by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), NO_MERGE) for b in range(256)] for a in range(256)])
        self.merged = {}  # left id and right id -> id (and rank) of the merged token
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 20 | right] = rank
        pairs = np.array(sorted(self.merged.items()), dtype=np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])
        #: tokens that can take part in a merge of a smaller rank than their own
        self.before_own = {token for pair, rank in self.merged.items() for token in (pair >> 20, pair & 0xFFFFF) if rank < token}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        whole = [self.ranks.get(word) for word in words]
        replayed = iter(self.merge([word for word, rank in zip(words, whole) if rank is None]))
        return [next(replayed) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words that are not tokens themselves."""
        if not words:
            return []
        merged, lengths = self.merged.get, np.fromiter(map(len, words), dtype=np.int64)
        letters, word = np.frombuffer(b"".join(words), dtype=np.uint8), np.repeat(np.arange(1, len(words) + 1), lengths)
        places = np.arange(len(letters)) + word
        laid_out = np.full(len(letters) + len(words) + 1, -1)  # each word between places that merge with nothing
        laid_out[places] = self.bytes_to_ids[letters]
        pair = np.full(len(laid_out), NO_MERGE)  # rank of the merge that may start at a place
        pair[places[:-1]] = np.where(np.diff(word) == 0, self.byte_pairs[letters[:-1], letters[1:]], NO_MERGE)
        self.merge_frequent(laid_out, pair)
        left = laid_out != TAKEN
        token, pair = laid_out[left].tolist(), pair[left]
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        index = {rank: at.tolist() for rank, at in by_rank(pair, np.arange(len(pair)), NO_MERGE)}
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(index.pop(rank))
            for done, place in enumerate(places, 1):
                right = after[place]
                if merged(token[place] << 20 | token[right]) != rank:
                    continue  # another merge has taken one of the two
                token[place], token[right] = rank, TAKEN
                beyond = after[place] = after[right]
                before[beyond] = place
                left, earlier = before[place], False
                for at, new in ((left, merged(token[left] << 20 | rank)), (place, merged(rank << 20 | token[beyond]))):
                    if new is not None:
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heapq.heappush(waiting, new)
                        earlier |= new < rank
                if earlier and done < len(places):  # that merge goes first
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(waiting, rank)
                    index[rank] += places[done:]
                    break
        left_over = np.array(token)
        kept = left_over >= 0
        ids = left_over[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept)[left_over == -1]).tolist()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]

    def merge_frequent(self, token: np.ndarray, pair: np.ndarray) -> None:
        """Replay the merges of the first ranks, which have the most places, each at all its places at once.

        Changes ``token``, where the right one of two merged tokens becomes
        ``TAKEN``, and ``pair`` to what is left for the other ranks.
        """
        after, before, word = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1), np.cumsum(token == -1)
        index = {rank: [at] for rank, at in by_rank(pair, np.arange(len(pair)), FREQUENT)}
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            standing = np.sort(np.concatenate(index.pop(rank)))
            places = standing = standing[(pair[standing] == rank) & (np.diff(standing, prepend=-1) > 0)]
            overlaps = np.r_[False, after[places[:-1]] == places[1:]][:len(places)]
            if overlaps.any():  # as in "aaaa": every other one of such a run
                order = np.arange(len(places))
                places = places[(order - np.maximum.accumulate(np.where(overlaps, 0, order))) % 2 == 0]
            if rank in self.before_own:
                places = places[~self.must_wait(rank, places, token, after, before, word)]
                if len(places) < len(standing):
                    index[rank] = [standing]  # looked at again; those merged now no longer count
                    heapq.heappush(waiting, rank)
            right = after[places]
            beyond = after[right]
            token[places], token[right], pair[right] = rank, TAKEN, NO_MERGE
            after[places], before[beyond] = beyond, places
            left = before[places]
            pair[left], pair[places] = self.rank_of(token[left], rank), self.rank_of(rank, token[beyond])
            touched = np.r_[left, places]
            for new, at in by_rank(pair[touched], touched, FREQUENT):
                if new not in index:
                    index[new] = []
                    heapq.heappush(waiting, new)
                index[new].append(at)

    def must_wait(self, rank: int, places: np.ndarray, token: np.ndarray, after: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which places come after one in their word whose merge makes way for a merge of a smaller rank."""
        left, right = before[places], after[places]
        beside = np.where(np.isin(left, right), rank, token[left])
        sooner = (self.rank_of(beside, rank) < rank) | (self.rank_of(rank, token[after[right]]) < rank)
        earlier = np.cumsum(sooner) - sooner
        return earlier > earlier[np.searchsorted(word[places], word[places])]

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Ranks of the merges of tokens that stand side by side."""
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NO_MERGE)


def by_rank(ranks: np.ndarray, places: np.ndarray, limit: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each rank below ``limit`` with its places."""
    found = np.flatnonzero(ranks < limit)
    found = found[np.argsort(ranks[found], kind="stable")]
    ranks, places = ranks[found], places[found]
    bounds = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)] if len(ranks) else [0]
    return ((int(ranks[start]), places[start:end]) for start, end in zip(bounds, bounds[1:]))


class Encoder:
    """Encodes and decodes texts with the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.replay = MergeReplay(ranks)
        self.words = regex.compile(WORDS).findall
        self.known: dict[str, bytes] = {}
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text that are not remembered yet."""
        known = self.known
        parts = {chunk: self.words(chunk) for chunk in chunks if not chunk.removeprefix(" ").isalpha()}
        words = list(chunks.difference(parts).union(*parts.values()).difference(known))
        known.update(zip(words, self.replay.encode([w.encode() for w in words])))
        for chunk, own in parts.items():
            if chunk not in known:
                known[chunk] = b"".join([known[w] for w in own])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [chunks_of(text) for text in texts]
        self.learn({c for chunks in split for c in chunks}.difference(self.known))
        get = self.known.__getitem__
        return [b"".join(map(get, chunks)) for chunks in split]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of ids."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)]


def chunks_of(text: str | None) -> list[str]:
    """Cut a text before each space that a visible character follows."""
    if not text:
        return []
    first, *rest = text.split(" ")
    if all(rest) and not any(map(str.isspace, {part[0] for part in rest})):
        return [first, *[" " + part for part in rest]]
    return [c for c in CHUNKS.split(text) if c]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a rank file."""
    return Encoder(path)


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids (array of int) of each text; none for a null or empty one."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = encoder(rank_file).encode(texts.to_pylist())
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))

    return ids(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The bytes that each array of ids stands for; empty for null."""

    @F.arrow_udf("binary")
    def text(arrays: pa.Array) -> pa.Array:
        lengths = np.asarray(arrays.value_lengths().fill_null(0), dtype=np.int64)
        flat = np.asarray(arrays.flatten(), dtype=np.int64)
        tool = encoder(rank_file)
        letters = tool.decode(flat)
        ends = np.r_[0, np.cumsum(tool.lengths[flat])][np.r_[0, np.cumsum(lengths)]]
        return pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])

    return text(ids)


def round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text decoded from them."""
    prepare_workers(spark)
    ranks = tokenizer_file(RANK_FILE, tokenizer_dir)
    encoded = read_table(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
