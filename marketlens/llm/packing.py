"""Packing documents into training sequences of several lengths.

Documents are encoded and cut into full windows of the longest context.  What
is left of each document is routed to the tier (a power of two) that just
holds it.  Each tier is packed by itself, from the longest: a window opens with
the tier's own piece, its gap takes the largest pieces of shorter tiers that
fit, and the last gap is filled by cutting one piece.  So every sequence is
exactly as long as its tier and nothing is padded; what a task has left at its
end is laid out in sequences of ever smaller powers of two.  Sequences of one
tier are numbered into step groups that all hold the same number of tokens.

Each task packs its own rows in one pass with a bounded pool, and no rows are
shuffled.  A null or empty text is a document of only the end token; rows with
equal ids are packed as the separate documents they are.  Columns other than
the id and the text are not read; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketlens.llm.bpe import WORDS, chunks_of, tokenizer_file
from marketlens.llm.common import prepare_workers, read_table

LONGEST, SHORTEST, END_TOKEN = 2048, 256, 1
STEP_TOKENS = 1 << 16
POOL_TOKENS = 4 << 20
REMEMBERED_WORDS = 100_000
VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
          " tier int, step_group long")


class IdEncoder:
    """Encodes texts as the vocabulary file's own tokenizer does, remembering words."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [token["content"] for token in described["added_tokens"]]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items()
                 if token not in self.special}
        self.words = tiktoken.Encoding("file", pat_str=WORDS.replace(r"\p{White_Space}", r"\s").replace(
            r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    @cached_property
    def whole(self) -> Tokenizer:
        """The file's own tokenizer, which only texts with special tokens need."""
        return Tokenizer.from_file(self.path)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if any(token in (text or "") for token in self.special):
            return ids_to_bytes(self.whole.encode(text, add_special_tokens=False).ids)
        chunks, known = chunks_of(text), self.known
        try:
            return b"".join([known[chunk] for chunk in chunks])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for chunk in set(chunks).difference(known):
                known[chunk] = ids_to_bytes(self.words.encode_ordinary(chunk))
            return b"".join([known[chunk] for chunk in chunks])


def ids_to_bytes(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=2)
def encoder(path: str) -> IdEncoder:
    """This process's encoder for a vocabulary file."""
    return IdEncoder(path)


class Packer:
    """Packs the documents of one task; ``rows`` gathers the placed pieces."""

    def __init__(self, first_sequence: int):
        self.next_sequence, self.rows = first_sequence, []
        self.pool, self.lengths, self.tokens = defaultdict(list), 0, 0  # pieces by length; lengths that occur, as bits
        self.packed = defaultdict(int)  # tokens so far of each tier
        self.first_group = first_sequence

    def add(self, doc_id: int, ids: bytes) -> None:
        """Place a document's full windows and keep the rest for packing."""
        total = len(ids) // 4
        full = total - total % LONGEST
        for start in range(0, full, LONGEST):
            self.place([(doc_id, start, ids[4 * start:4 * (start + LONGEST)], total)], LONGEST)
        if full < total:
            self.keep((doc_id, full, ids[4 * full:], total))
        if self.tokens > POOL_TOKENS:
            self.pack()

    def keep(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.pool[length].append(piece)
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, longest: int) -> tuple | None:
        """The longest kept piece of at most ``longest`` tokens."""
        length = (self.lengths & ((2 << longest) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.pool[length].pop()
        self.tokens -= length
        if not self.pool[length]:
            self.lengths ^= 1 << length
        return piece

    def fill(self, tier: int) -> None:
        """One full sequence; the pool must hold that many tokens."""
        pieces, gap = [], tier
        while gap:
            piece = self.take(gap)
            if piece is None:  # all that is left is longer: cut the shortest
                doc_id, start, ids, total = self.take((self.lengths & -self.lengths).bit_length() - 1)
                piece = doc_id, start, ids[:4 * gap], total
                self.keep((doc_id, start + gap, ids[4 * gap:], total))
            pieces.append(piece)
            gap -= len(piece[2]) // 4
        self.place(pieces, tier)

    def pack(self) -> None:
        """Pack each tier while it has pieces of its own and enough to fill its windows."""
        tier = LONGEST
        while tier >= SHORTEST:
            own = ((2 << tier) - 1) ^ ((2 << (tier // 2)) - 1 if tier > SHORTEST else 1)
            while self.lengths & own and self.tokens >= tier:
                self.fill(tier)
            tier //= 2

    def finish(self) -> None:
        """Lay out the last tokens in sequences of decreasing powers of two."""
        self.pack()
        while self.tokens:
            self.fill(min(LONGEST, 1 << (self.tokens.bit_length() - 1)))

    def place(self, pieces: list[tuple], tier: int) -> None:
        offset, group = 0, self.packed[tier] // STEP_TOKENS
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.next_sequence, offset, tier,
                              self.first_group + group))
            offset += length
        self.packed[tier] += tier
        self.next_sequence += 1


def pack_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per placed piece of a document.

    ``sequence_id`` names a sequence and ``offset`` the piece's place in it;
    ``tier`` is the sequence's length, and ``tier`` with ``step_group`` names
    the sequences of one training step, all of the same length.
    """
    schema = pa.schema([(name, pa.int32() if kind == "int" else pa.int64())
                        for name, kind in (column.split() for column in PIECES.split(","))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(TaskContext.get().partitionId() << 36), encoder(vocabulary_file).encode
        end = ids_to_bytes([END_TOKEN])

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(schema)
            packer.rows = []
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                packer.add(doc_id, encode(text) + end)
            yield placed()
        packer.finish()
        encoder(vocabulary_file).known.clear()  # workers live on
        yield placed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def pack_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    prepare_workers(spark)
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(VOCABULARY_FILE, tokenizer_dir))
