"""Exact token counts at every prefix of a text, by dynamic programming.

The tokens of a BPE encoding are fixed by its neighbours: a row of tokens is
the encoding of its text exactly when each adjacent pair of them is the
encoding of its own two-token text.  So the last token of every prefix, and
with it the number of tokens, follows from those of shorter prefixes.  One
pass over a text then answers how many tokens any cut of it has, where a token
budget ends and whether the text is over a limit, with no further encoding.

No token of a SentencePiece BPE model with white-space splitting runs from a
letter into a space, so the tables are computed once for each distinct word of
a batch, remembered up to a fixed number, and strung together for whole texts.

A null text counts as empty and has no prefixes.  Other columns of the table
are left alone; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import tokenizer_file
from marketlens.llm.common import prepare_workers, read_table

SPACE = "▁"
WORD_STARTS = re.compile(f"(?<!{SPACE}){SPACE}")
MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REMEMBERED_WORDS, REMEMBERED_PAIRS = 250_000, 300_000


class PrefixCounter:
    """Token counts of all prefixes under a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(model.get_piece_size())
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in pieces
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError(f"{path} has tokens that run into a following space")
        self.longest: dict[str, int] = {}  # last three characters -> length of the longest token that ends so
        for piece in self.scores:
            self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 2))
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text: the best-scored adjacent pair merges first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = max((scores.get(parts[i] + parts[i + 1], -1e30), -i) for i in range(len(parts) - 1))
            if best == -1e30:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        found = self.adjacent.get((left, right))
        if found is None:
            if len(self.adjacent) >= REMEMBERED_PAIRS:
                self.adjacent.clear()
            found = self.adjacent[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def learn(self, words: set[str]) -> None:
        """Remember how the token count changes with each character of words that follow a space.

        In sorted order, a word takes over the table of the characters that it
        shares with the word before it.
        """
        last, counts, scores, fits, longest = [""], [0], self.scores, self.fits, self.longest.get
        before = ""
        for key in sorted(words):
            word = SPACE + key
            shared = 0
            for one, other in zip(word, before):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest(word[max(0, end - 3):end], 2)), end):
                    token = word[start:end]
                    if (token in scores or start == end - 1) and fits(last[start], token):
                        break
                last.append(token)
                counts.append(counts[start] + (1 if token in scores else len(token.encode())))
            self.known[key] = array("b", map(sub, counts[1:], counts)).tobytes()
            before = word

    def prefix_counts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token counts of the first 1, 2, ... characters of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [words_of(text) for text in texts]
        self.learn({word for words in split for word in words}.difference(self.known))
        get = self.known.__getitem__
        return [np.cumsum(np.frombuffer(b"".join(map(get, words)), dtype=np.int8), dtype=np.int32)[1:] for words in split]


def words_of(text: str | None) -> list[str]:
    """The words of a text, each without the one space that stands before it; further spaces stay with the word."""
    if not text:
        return []
    if text[0] != " " and "  " not in text and SPACE not in text:
        return text.split(" ")
    return WORD_STARTS.split(SPACE + text.replace(" ", SPACE))[1:]


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """This process's counter for a model file."""
    return PrefixCounter(path)


def prefix_token_counts(text: Column, model_file: str) -> Column:
    """Array whose n-th element is the exact token count of the first n characters."""

    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        found = counter(model_file).prefix_counts(texts.to_pylist())
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *found])))

    return counts(text)


def token_count(counts: Column) -> Column:
    """Tokens of the whole text, from its prefix counts."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(counts: Column, budget: int) -> Column:
    """Most leading characters whose encoding takes at most ``budget`` tokens."""
    within = F.transform(counts, lambda tokens, at: F.when(tokens <= budget, at + 1))
    return F.coalesce(F.array_max(within), F.lit(0))


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes and tokens of its whole text, and whether the tokens exceed the context limit."""
    prepare_workers(spark)
    counts = prefix_token_counts(F.col("text"), tokenizer_file(MODEL_FILE, tokenizer_dir))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(counts).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
