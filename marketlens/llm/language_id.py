"""Language identification with string kernels.

The kernel of two texts is the number of byte n-grams (n = 1, 2, 3; the
blended spectrum) present in both, over the geometric mean of how many each
has.  A bounded, hash-chosen sample of labelled texts is gathered, some of
them serve as Nyström landmarks, and one-versus-rest kernel ridge regression
is solved on the landmark features.  Whole texts are then scored in batches by
two matrix products: n-gram presence by landmarks, and landmarks by languages.

A null text and one without any letter get ``und`` with score 0, as does every
text when nothing is labelled.  Equal texts get equal answers.  Scoring is a
column function: other columns of the table are neither used nor changed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE, RIDGE = 400, 32, 1e-3
LETTER = regex.compile(r"\p{L}")
#: Bytes that are no letters, as spaces; upper case A-Z is lower case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """Sorted codes of the distinct byte n-grams of a text: the bytes, with n above them."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(FOLD) + b"  ", dtype=np.uint8).astype(np.uint32)
    three = np.unique(b[:-2] << 16 | b[1:-1] << 8 | b[2:])
    two, one = np.unique(three >> 8), np.unique(three >> 16)
    return np.concatenate([one | 1 << 24, two | 2 << 24, three | 3 << 24])


@dataclass(frozen=True)
class KernelModel:
    """Landmarks as a presence matrix over their n-grams, and the weights of each language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray  # n-grams by landmarks, scaled by each landmark's size
    weights: np.ndarray  # landmarks by languages

    def kernel(self, sets: list[np.ndarray]) -> np.ndarray:
        """Kernel of texts, given as n-gram sets, with the landmarks."""
        present = np.zeros((len(sets), len(self.grams)), dtype=np.float32)
        for row, grams in zip(present, sets):
            at = np.searchsorted(self.grams, grams)
            at[at == len(self.grams)] = 0
            row[at[self.grams[at] == grams]] = len(grams) ** -0.5
        return present @ self.landmarks

    def predict(self, texts: list[str | None], at_once: int = 128) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, text in enumerate(texts) if self.languages and text and LETTER.search(text)]
        for first in range(0, len(known), at_once):
            rows = known[first:first + at_once]
            scores = self.kernel([ngrams(texts[i]) for i in rows]) @ self.weights
            for i, best, score in zip(rows, scores.argmax(axis=1), scores.max(axis=1)):
                found[i] = self.languages[best], float(min(1.0, max(0.0, score)))
        return found


def fit(texts: list[str], languages: list[str]) -> KernelModel:
    """Solve the one-versus-rest regressions on labelled texts; the first of each language are landmarks."""
    labels = sorted(set(languages))
    sets = [ngrams(text) for text in texts]
    chosen = [i for label in labels for i in [i for i, own in enumerate(languages) if own == label][:LANDMARKS_PER_LANGUAGE]]
    if not chosen:
        return KernelModel([], np.empty(0), np.empty((0, 0)), np.empty((0, 0)))
    grams = np.unique(np.concatenate([sets[i] for i in chosen]))
    landmarks = np.zeros((len(grams), len(chosen)), dtype=np.float32)
    for column, i in enumerate(chosen):
        landmarks[np.searchsorted(grams, sets[i]), column] = len(sets[i]) ** -0.5
    model = KernelModel(labels, grams, landmarks, np.empty(0))
    among = (landmarks.T @ landmarks).astype(np.float64)
    near = np.concatenate([model.kernel(sets[i:i + 128]) for i in range(0, len(sets), 128)]).astype(np.float64)
    truth = np.array([[own == label for label in labels] for own in languages], dtype=np.float64)
    share = 1 / truth.sum(axis=0)[truth.argmax(axis=1)]  # each language counts alike
    weighted = near * share[:, None]
    system = near.T @ weighted + RIDGE * among + 1e-8 * np.eye(len(chosen))
    return KernelModel(labels, grams, landmarks, np.linalg.solve(system, weighted.T @ truth).astype(np.float32))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label may only be used to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> KernelModel:
    """Fit on about ``per_language`` labelled texts of each language, chosen by a hash of the id, outside the held-out part."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    shares = [(row["lang"], per_language / row["count"]) for row in labelled.groupBy("lang").count().collect()]
    if not shares:
        return fit([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares for x in pair]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sorted(tuple(row) for row in sample.select("doc_id", "text", "lang").collect())
    return fit([row[1] for row in rows], [row[2] for row in rows])


def language_of(text: Column, model: KernelModel) -> Column:
    """Struct of the predicted language and its score."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""

    @F.arrow_udf("boolean")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([bool(text and LETTER.search(text)) for text in texts.to_pylist()], pa.bool_())

    return of(text)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score of every document, with the rows held out from training marked."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), train(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
