"""License scan: ordered signature rules, evaluated with Spark's own functions.

A text is normalised to lower-case words.  Texts without any of a few telling
words are dismissed; in the others, each rule whose keyword occurs is matched,
and every match becomes a detection, an interval of words with a priority.  A
detection that lies inside one of a better priority, or inside a longer one of
its own, is suppressed.  So "lesser general public license" isn't reported as
the general one too.  Base phrases are never suppressed.

A null text counts as empty and has no words.  Rows that repeat both id and
text get the same answer each; rows without an id are judged like others.
Columns other than the id and the text are left alone, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import ascii_lower, read_table
from marketlens.llm.license_rules import BASE_PHRASES, SIGNATURES

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE, GRANT, IDENTIFIER, NAME = range(4)
#: How sure a detection of each priority makes a license.
CONFIDENCE = {BASE: 1.0, GRANT: 0.95, IDENTIFIER: 0.9, NAME: 0.6}
#: Found as parts of words, except for the two short ones.
GATE = "|".join(rf"(?<![a-z0-9]){word}(?![a-z0-9])" if len(word) < 4 else word for word in SIGNATURES)


def rules() -> list[tuple[str, str, int, str]]:
    """All rules in order, as label, keyword, priority and pattern."""
    found = [(label, phrase.split()[-2], BASE, phrase) for phrase, label in BASE_PHRASES.items()]
    for lines in SIGNATURES.values():
        for line in lines.strip().splitlines():
            label, keyword, *patterns = line.split(" | ")
            found += [(label, keyword, priority, pattern)
                      for priority, column in zip((GRANT, IDENTIFIER, NAME), patterns) for pattern in column.split(";") if pattern]
    return found


def words_of(text: Column) -> Column:
    """The words of a text, in lower case, with single spaces between them."""
    return F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORDS, " "))


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def detect_licenses(docs: DataFrame) -> DataFrame:
    """One row per detection that stands: text key, label, priority, first word and the word after the last."""
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(priority).alias("priority"),
                               F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])").alias("pattern")) for label, keyword, priority, pattern in rules()])
    telling = docs.where(F.lower("text").rlike(GATE)).select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    tried = telling.withColumn("rule", F.explode(F.filter(table, lambda rule: F.contains(F.col("words"), rule.keyword))))
    matches = tried.select("doc_id", "text_key", "rule", F.split("words", F.col("rule.pattern"), -1).alias("between"),
                           F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)).alias("found")).where(F.size("found") > 0)
    lengths = F.transform("found", lambda match, at: F.struct(
        (spaces(F.get("between", at)) - (at > 0).cast("int")).alias("before"), (spaces(match) + 1).alias("length")))
    placed = matches.select("doc_id", "text_key", "rule", F.posexplode(lengths).alias("nth", "match")).repartition("doc_id", "text_key")
    placed = placed.dropDuplicates(["doc_id", "text_key", "rule", "nth"])  # of repeated rows
    along = Window.partitionBy("doc_id", "text_key", "rule").orderBy("nth")
    found = placed.withColumn("end", F.sum(F.col("match.before") + F.col("match.length")).over(along)).select(
        "doc_id", "text_key", "rule.label", "rule.priority", (F.col("end") - F.col("match.length")).alias("start"), "end")
    outer = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "priority", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.lit(None).cast("long")
    for priority in (GRANT, IDENTIFIER, NAME):
        reach = F.when(F.col("priority") == priority, F.max(F.when(F.col("priority") <= priority, F.col("end"))).over(outer)).otherwise(reach)
    return found.withColumn("reach", reach).where("reach is null or reach < end").drop("reach").distinct()


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, base phrases with their first and last place, labels of the base phrases and of all rules, and a score."""
    docs = read_table(spark, folder, "documents")
    base = F.col("priority") == BASE
    labels = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    confidence = F.element_at(F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), F.col("priority"))
    found = detect_licenses(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"), F.max(confidence).alias("score"))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "text_key", F.when(F.col("words") == "", F.lit(0).cast("long")).otherwise(spaces(F.col("words")) + 1).alias("n_words"))
    joined = words.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                         F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                         F.coalesce("score", F.lit(0.0)).alias("score"))
