"""Operators on documents, on small made-up texts, against plain versions of the same thing."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import bpe, exact_dedup, language_id, licenses, near_dedup, packing, repeats, token_counts
from marketlens.llm.common import prepare_workers
from marketlens.session import new_run_dir, shared_dir

SCHEMA = "doc_id long, text string, lang string, anchor string, left string"
WORDS = "river stone lamp green seven under paper cloud north mild table winter coast bread light small over turn".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed"]) for _ in range(words))


def corpus() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd and long texts, nulls."""
    base, passage = prose(1, 200), prose(2, 40)
    texts = [base, base.upper(), base + " at the end", base.replace("river", "lake", 1), passage, prose(3, 30) + passage, passage + prose(4, 30),
             passage * 3, None, None, "", "   ", "?!", "a", "é漢🎉 x", "x" * 3000, "ab " * 2000, "  two  spaces \n\t and <|endoftext|> <s>",
             "Under the MIT License. Apache License, Version 2.0; CC BY-NC", "under the mit license under the mit license", prose(5, 4000)]
    return [(i + 1, text, None if i % 3 else "en", "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    prepare_workers(spark)
    shared_dir(spark)
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


TEXTS = {row[0]: row[1] or "" for row in corpus()}


def test_bpe_matches_the_library_and_decodes_to_the_text(spark, folder):
    ranks = bpe.encoder(bpe.tokenizer_file(bpe.RANK_FILE)).replay.ranks
    pattern = bpe.WORDS.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.round_trip(spark, folder).collect():
        ids = library.encode_ordinary(TEXTS[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(TEXTS[row.doc_id].encode()).hexdigest()


def test_words_in_which_a_merge_makes_way_for_an_earlier_one_match_the_library():
    """Made-up words of few letters and of frequent tokens, with long runs."""
    encoder, draw = bpe.encoder(bpe.tokenizer_file(bpe.RANK_FILE)), random.Random(5).choices
    ranks = encoder.replay.ranks
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    frequent = [token.decode() for token in list(ranks)[:4000] if token.isalpha() and token.isascii()]
    words = ["".join(draw(letters, k=length)) for letters in ("ab", "ei", "the", "aeinst", frequent)
             for length in (2, 5, 9, 40) for _ in range(500)] + ["a" * 9999, "ab" * 5000]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode_ordinary(word)


def test_every_prefix_count_is_that_of_the_library():
    path = bpe.tokenizer_file(token_counts.MODEL_FILE)
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.counter(path)
    for text in TEXTS.values():
        counts, = counter.prefix_counts([text])
        assert len(counts) == len(text)
        for end in {*range(1, min(60, len(text) + 1)), len(text)} - {0}:
            assert counts[end - 1] == len(library.encode(text[:end]))


def test_longest_prefix_within_a_budget(spark, docs):
    counts = token_counts.prefix_token_counts(F.col("text"), bpe.tokenizer_file(token_counts.MODEL_FILE))
    library = sentencepiece.SentencePieceProcessor(model_file=bpe.tokenizer_file(token_counts.MODEL_FILE))
    for row in docs.select("doc_id", token_counts.longest_prefix(counts, 12).alias("end")).collect():
        text = TEXTS[row.doc_id]
        assert len(library.encode(text[:row.end])) <= 12
        assert row.end == len(text) or len(library.encode(text[:row.end + 1])) > 12


def test_packing_places_every_token_once_without_padding(spark, folder):
    library = Tokenizer.from_file(bpe.tokenizer_file(packing.VOCABULARY_FILE))
    ids = {doc: [*library.encode(text, add_special_tokens=False).ids, 1] for doc, text in TEXTS.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_corpus(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == ids.keys()
    for doc, own in pieces.items():
        end = 0
        for row in sorted(own, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (end, len(ids[doc]))
            end += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[doc][row.start:end], dtype="<u4").tobytes())
        assert end == len(ids[doc])
    for own in sequences.values():
        end = 0
        for row in sorted(own, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end == own[0].tier <= 2048 and end & (end - 1) == 0


@pytest.mark.parametrize("bucket_rows", [2, 50_000])
def test_equal_texts_keep_their_largest_id(spark, docs, bucket_rows):
    groups = defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc, text in TEXTS.items():
        groups[text.translate(lower)].append(doc)
    rows = exact_dedup.find_copies(docs, new_run_dir(spark, "test-index"), bucket_rows).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id].translate(lower)
        assert (row.keep_id, row.group_size, row.kept) == (max(groups[text]), len(groups[text]), row.doc_id == max(groups[text]))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_that_share_a_key_are_chained():
    import pyarrow as pa
    batch = pa.record_batch([[7, 7, 7], ["a", "b", "a"], ["x", "y", "x"], [1, 2, 5], [1, 1, 2]], names=["key", "plain", "sha256", "keep_id", "group_size"])
    assert [r for b in exact_dedup.chain_entries(iter([batch])) for r in b.to_pylist()] == [
        {"key": 7, "chain": 0, "sha256": "x", "keep_id": 5, "group_size": 3}, {"key": 7, "chain": 1, "sha256": "y", "keep_id": 2, "group_size": 1}]


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = {}
    for doc, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    linked = {a: {b for b in sets if b != a and sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for row in near_dedup.near_duplicates(docs).collect():
        group, new = {row.doc_id}, {row.doc_id}
        while new:
            new = {b for a in new for b in linked[a]} - group
            group |= new
        assert (row.class_id, row.n_links) == (min(group), len(linked[row.doc_id])), row


def test_links_across_blocks_are_counted_once(spark, docs, monkeypatch):
    texts = [(i, prose(9, 150) + f" {i}", None, None, None) for i in range(30)]  # made-up near copies
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    rows = near_dedup.near_duplicates(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {(row.class_id, row.n_links) for row in rows} == {(0, 29)}


@pytest.mark.parametrize("crowded", [None, 2, 8])
def test_repeated_passages_match_a_scan_of_all_windows(spark, folder, monkeypatch, crowded):
    if crowded:  # few regions make an anchor crowded, and all documents are looked at
        monkeypatch.setattr(repeats, "CROWDED_REGIONS", crowded)
        monkeypatch.setattr(repeats, "SAMPLED_ONE_IN", 1)
    first = {}
    for doc, text in sorted(TEXTS.items()):
        data = text.encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    for row in repeats.remove_repeats(spark, folder).collect():
        data = TEXTS[row.doc_id].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < row.doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))), row
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_anchors_travel_small_and_spread_evenly():
    """Less than a third of the 16 bytes that an anchor and its document have, about as many anchors for each part, and nothing lost."""
    draw = np.random.default_rng(7)
    found = [repeats.regions(draw.integers(97, 123, 5000, dtype=np.uint8).tobytes()) for _ in range(200)]
    anchors = np.concatenate([anchors for anchors, _, _ in found])
    docs = np.repeat(np.arange(200), [len(anchors) for anchors, _, _ in found])
    order = np.argsort(anchors, kind="stable")
    anchors, docs = anchors[order], docs[order]
    sizes = {part: own.stop - own.start for part, own in repeats.deal(anchors, 8)}
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.2 * len(anchors) / 8
    packed = repeats.packed_numbers(np.diff(anchors, prepend=np.uint64(0)), docs)
    steps, owners = repeats.unpacked_numbers(packed, 2)
    assert len(packed) < 5 * len(anchors) and (np.cumsum(steps) == anchors).all() and (owners == docs).all()
    texts = [b"x" * (int(at) % 90) for at in order]
    regions = repeats.unpacked_regions(repeats.packed_regions(anchors, docs, order, texts))
    assert regions.to_pydict() == {"anchor": anchors.tolist(), "doc_id": docs.tolist(), "start": order.tolist(), "bytes": texts}


def test_maximal_repeats_list_all_occurrences():
    found = {(length, *sorted(zip(owners.tolist(), offsets.tolist())))
             for length, owners, offsets in repeats.maximal_repeats([b"xabcdefghiy", b"zabcdefghiw", b"abcdefgh"], np.zeros(3, dtype=int), shortest=8)}
    assert found == {(9, (0, 1), (1, 1)), (8, (0, 1), (1, 1), (2, 0))}


def test_license_phrases_and_suppression(spark, folder):
    rows = {row.doc_id: row for row in licenses.scan_licenses(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    by_text = {text: rows[doc] for doc, text in TEXTS.items()}
    row = by_text["Under the MIT License. Apache License, Version 2.0; CC BY-NC"]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (12, 3, 0, 9, "apache-2,cc-by-nc,mit")
    row = by_text["under the mit license under the mit license"]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (8, 2, 0, 4, "mit")
    assert (by_text["?!"].n_words, by_text["?!"].labels, by_text["?!"].first_word) == (0, "", None)
    text = [(1, "released under the GNU Lesser General Public License", None, None, None)]
    assert {row.label for row in licenses.detect_licenses(spark.createDataFrame(text, SCHEMA)).collect()} == {"lgpl"}


def shortest_matches(pattern: str) -> set[str]:
    """Texts that a license pattern matches, one for each choice it leaves, without its optional parts."""
    plain = re.sub(r"\(\?:[^()]*\)\?|\\d\*|\.\{0,\d+\}", "", pattern).replace("[sc]", "s").replace(r"\d", "1").replace(r"\w+", "x")
    parts = re.split(r"\(\?:([^()]*)\)", re.sub(r"[^)]\?(?!:)", "", plain))
    return {"".join(choice) for choice in itertools.product(*[part.split("|") for part in parts])}


def test_every_license_pattern_is_tried_on_the_texts_it_matches():
    for label, keyword, _, pattern in licenses.rules():
        for text in shortest_matches(pattern):
            assert re.fullmatch(pattern, text), (pattern, text)
            assert keyword in text and re.search(licenses.GATE, text), (label, keyword, text)


def test_licenses_named_only_by_an_identifier_or_link(spark):
    marks = {"SPDX-License-Identifier: MS-PL": "ms-pl", "SPDX-License-Identifier: SSPL-1.0": "sspl-1", "SPDX-License-Identifier: BUSL-1.1": "busl-1.1",
             "see https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3", "released under the Apache terms": "apache-2"}  # made-up texts
    rows = [(i, text, None, None, None) for i, text in enumerate(marks)]
    found = defaultdict(set)
    for row in licenses.detect_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        found[row.doc_id].add(row.label)
    assert all(label in found[i] for i, label in enumerate(marks.values())), found


def test_language_accuracy_on_held_out_documents(spark, data_root):
    found = language_id.identify_languages(spark, str(data_root / "sf0.01"))
    truth = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark, folder):
    rows = {row.doc_id: row.lang_pred for row in language_id.identify_languages(spark, folder).collect()}
    for doc, text in TEXTS.items():
        assert (rows[doc] == "und") == (not any(map(str.isalpha, text)))


def test_unlabelled_documents_stay_in_the_corpus(spark, docs):
    kept = corpus_pipeline.keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {row.doc_id for row in kept} == {doc for doc, text in TEXTS.items() if any(map(str.isalpha, text))}


def test_rows_loaded_twice_stay_once(spark, docs):
    once = corpus_pipeline.drop_copies(spark, docs, "").collect()
    twice = corpus_pipeline.drop_copies(spark, docs.union(docs), "").collect()
    assert sorted(row.doc_id for row in twice) == sorted(row.doc_id for row in once)
    assert {row.doc_id: row.text for row in twice} == {row.doc_id: row.text for row in once}


@pytest.mark.parametrize("job", [bpe.round_trip, token_counts.count_document_tokens, packing.pack_corpus, exact_dedup.dedup_documents,
                                 near_dedup.find_near_duplicates, repeats.remove_repeats, licenses.scan_licenses, language_id.identify_languages])
def test_an_empty_table_gives_an_empty_result(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_repeated_rows_do_not_move_license_phrases(spark, tmp_path):
    rows = [(1, "x under the mit license")] * 2 + [(2, "under the mit license, under the mit license")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.doc_id, r.n_base, r.first_word, r.last_word) for r in licenses.scan_licenses(spark, str(tmp_path)).collect())
    assert found == [(1, 1, 1, 1)] * 2 + [(2, 2, 0, 4)]


def test_number_signs_are_no_letters():
    model = language_id.fit(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    assert [lang for lang, _ in model.predict(["½ ² Ⅷ 7", "cat", None])] == ["und", "en", "und"]


def test_different_texts_under_one_id_are_different_documents(spark):
    prepare_workers(spark)
    docs = spark.createDataFrame([(1, "a text of its own"), (1, "a copy"), (2, "a copy"), (2, "a copy"), (None, "A COPY"), (None, None)], "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_copies(spark, docs, "").collect(), key=str) == [(1, "a text of its own"), (2, "a copy"), (None, None)]


def test_passages_are_cut_beside_columns_of_any_name(spark):
    shared, own = prose(50, 30), prose(51, 30)
    docs = spark.createDataFrame([(1, shared, "a", "b", "c", 9), (2, f"{own} {shared}", "a", "b", "c", 9), (3, shared, "a", "b", "c", 9), (4, None, "a", "b", "c", 0)],
                                 "doc_id long, text string, spans string, span_doc string, left string, n_chars long")
    left = {row.doc_id: row for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left.keys() == {1, 2, 4} and left[1].text == shared and left[4].text is None
    assert left[2].text.strip() == own and left[2].n_chars == len(left[2].text) and left[2][2:5] == ("a", "b", "c")


def test_the_pipeline_packs_what_every_stage_has_kept(spark, tmp_path):
    """Made-up documents: two copies, a near copy, one without letters, and one that is kept whole."""
    text, other = prose(60, 120), prose(61, 120)
    rows = [(1, text), (2, text), (3, text + " again"), (4, "123"), (5, other)]
    spark.createDataFrame([(*row, "en", "web", 1) for row in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == {2, 5}
