"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before has kept and returns documents with the same columns, except the last,
which returns the packed pieces.  ``run`` applies them to a folder's
``documents`` table and writes every result as Parquet before the next step
reads it, so a lost executor costs one step's tasks and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, language_id, near_dedup, packing, repeats
from marketlens.llm.bpe import tokenizer_file
from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import new_run_dir, shared_dir

#: Column that tells texts apart; no table has one of that name.
DIGEST = "digest of text"


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, or in any if none could be learned; texts that are null or have no letter go."""
    prepare_workers(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letters(F.col("text")))
    found = language_id.language_of(F.col("text"), model)
    return docs.where(found["lang"] != language_id.UNKNOWN)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id, and once if its row is repeated.

    A null text counts as empty.  Different texts under one id are different documents.
    """
    prepare_workers(spark)
    copies = exact_dedup.find_copies(docs, new_run_dir(spark, "text-index")).where("not kept").select("doc_id", "text_sha256")
    plain, _ = exact_dedup.text_columns(F.col("text"))
    keyed = docs.withColumn(DIGEST, F.sha2(plain, 256))
    same = keyed["doc_id"].eqNullSafe(copies["doc_id"]) & (keyed[DIGEST] == copies["text_sha256"])
    return keyed.join(copies, same, "left_anti").dropDuplicates(["doc_id", DIGEST]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id; null and short texts have none."""
    prepare_workers(spark)
    shared_dir(spark)
    others = near_dedup.near_duplicates(docs).where("doc_id <> class_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that one of a smaller id has too; those of which nothing is left go.

    Texts that are null or have no such passage stay as they are, and so do all other columns but ``n_chars``.
    """
    prepare_workers(spark)
    rest = F.col(repeats.REST)
    left = repeats.without_repeats(docs, as_text=True).where((rest["n_spans"] == 0) | (rest["kept"] != ""))
    changed = {"text": F.when(rest["n_spans"] > 0, rest["kept"]).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(rest["n_spans"] > 0, F.char_length(rest["kept"])).otherwise(F.col("n_chars")).cast("long")
    return left.withColumns(changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences; a null text is packed as an empty one."""
    prepare_workers(spark)
    return packing.pack_documents(docs, tokenizer_file(packing.VOCABULARY_FILE))


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    path = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
