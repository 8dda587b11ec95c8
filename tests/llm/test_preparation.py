"""Mixing, sharding, packing, fingerprints, URL filters and language identification."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchpulse.llm import imatch, language, mixing, packing, queries, shards, tokens, urls
from matchpulse.llm.common import word_count
from tests.llm.rows import SCHEMA, clashing, odd_documents, sentence, texts_of


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).persist()


def test_mix_meets_targets(docs):
    sized = clashing(docs).withColumn("size", word_count(F.col("text")))
    rows = mixing.mix(sized, mixing.source_targets(sized, "source", "size")).collect()
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.copies in (0, 1, 2)
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3
    again = mixing.mix(sized.repartition(2), mixing.source_targets(sized, "source", "size")).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again)


def test_pair_rounding_keeps_the_total():
    size, luck = np.arange(1, 200, dtype=float), np.random.default_rng(3)
    part = luck.random(199)
    done = mixing.round_pair_by_pair(size, part, luck)
    assert np.isclose((size * done).sum(), (size * part).sum()) and (~np.isin(done, [0, 1])).sum() <= 1


def test_shards_are_even_and_gapless(spark):
    rows = [(i, 1000 if i % 3 == 0 else i) for i in range(3000)] + [(None, 5), (7, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text_key long").withColumn("size", F.lit(10)).repartition(4)
    out = shards.assign_shards(docs, 16, "size").collect()
    by = defaultdict(list)
    for r in out:
        by[r.shard].append(r.slot)
    assert len(out) == len(rows) and len(by) == 16
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 6


def test_packing_restores_every_document(docs):
    encoded = packing.tokenised(docs, tokens.vocabulary(tokens.default_vocabulary()), 256)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(encoded, 256).collect():
        parts[r.doc][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert len(parts[r.doc][r.start]) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts_of(docs).items():
        ids = [x for _, piece in sorted(parts[i].items()) for x in piece]
        assert ids == [*model.encode(text, add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_added_tokens_are_one_id():
    path = tokens.default_vocabulary()
    encode, model = tokens.Encoder(tokens.vocabulary(path)), Tokenizer.from_file(path)
    # Made up for the test: texts that quote the end-of-text marker.
    for text in ("<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n three", "<|endoftext| >", "<|>"):
        assert encode(text).tolist() == model.encode(text, add_special_tokens=False).ids
    assert encode("a<|endoftext|>b").tolist().count(50256) == 1


def test_histogram_is_used_up():
    histogram = np.random.default_rng(1).integers(0, 500, packing.BINS + 1)
    histogram[0] = 0
    found = packing.recipes(histogram)
    assert (sum(way * times for way, times in found) == histogram).all()
    assert all((way * np.arange(packing.BINS + 1)).sum() <= packing.BINS for way, _ in found)


def test_fingerprints_follow_edits(spark):
    rows = [(i, sentence(i % 90, 150)) for i in range(100)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = imatch.lexicon(docs, low=0.02, high=0.95)
    got = {r.doc_id: r.fingerprint for r in imatch.fingerprints(docs, terms).collect()}
    assert got[3] == got[93] and got[3] != got[4] and got[200] == got[201] == "0" * 256
    known = frozenset(t % 2**64 for t in terms)
    a, b = (imatch.fingerprint(sentence(s, 150), known) for s in (3, 4))
    edited = imatch.fingerprint(sentence(3, 150) + " unseen words", known)
    assert imatch.likeness(a, edited) == 1 > imatch.likeness(a, b)


def test_url_rules(spark):
    bad = [("http://x.cheap-pills.org/buy/now", True)] * 8 + [(f"http://site{i}.org/news/{i}", False) for i in range(60)]
    mined = urls.mine_rules(spark.createDataFrame(bad, "url string, bad boolean"))
    pages = [(1, "http://cheap-pills.org/buy/7"), (2, "https://WWW.Example.com/en/1?q=/es/"), (3, "http://a.example.com/en/1"),
             (4, "http://news.org/x"), (5, None), (6, "no scheme"), (7, "http://b.net/es/1"), (8, "http://notexample.com#/en/")]
    out = urls.judge_urls(clashing(spark.createDataFrame(pages, "page_id long, url string")), queries.URL_RULES, mined)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == {
        1: ("cheap-pills.org", "/buy/7", None, "block"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("a.example.com", "/en/1", "example.com/en/", "block"), 4: ("news.org", "/x", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("b.net", "/es/1", "net/es/", "block"),
        8: ("notexample.com", "", None, "allow")}


def test_held_out_languages(spark, data_root):
    rows = queries.identify_languages(spark, data_root).filter("held_out").join(
        spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert rows.filter("lang_pred = lang").count() >= 0.97 * rows.count()


def test_automaton_finds_the_longest_phrases():
    text = "abracadabra"
    moves = language._automaton([ord(c) - 97 for c in text], 26)
    for a in range(len(text)):
        for b in range(a + 1, len(text) + 1):
            for piece in (text[a:b], text[a:b] + "b"):
                state = 0
                for c in piece:
                    state = moves[state][ord(c) - 97] if state >= 0 else -1
                assert (state >= 0) == (piece in text)


def test_scripts_of_many_letters():
    # Made up for the test: three languages that use different letters of one large script, and an alphabet.
    han = [chr(0x4E00 + i) for i in range(6000)]
    parts = {"aa": han[300::2], "bb": han[301::2], "cc": han[:300], "dd": "abcdefghijklmnopqrstuvwxyz"}
    text = {name: "".join(random.Random(name).choices(letters, k=9000)) for name, letters in parts.items()}
    parser = language.CrossParser({name: t[:8000] for name, t in text.items()})
    held_out = [t[8000:] for t in text.values()]
    assert [name for name, _ in parser.predict(held_out)] == list(parts)
    assert len({tuple(parser.spelling[parser.codes[ord(c)]]) for c in set(text["aa"][:8000])}) == len(set(text["aa"][:8000]))
    assert parser.width < 300


def test_unlabelled_documents_are_kept(spark, docs):
    lettered = {i for i, t in texts_of(docs).items() if any(c.isalpha() for c in t)}
    for label in (None, "und"):
        kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(label).cast("string")), "")
        assert {r.doc_id for r in kept.collect()} == lettered and kept.columns == docs.columns


def test_texts_without_letters_are_undetermined(docs):
    sample = {"xx": sentence(90, 200), "yy": "quyz wexq " * 90}
    got = {r.doc_id: r.lang_pred for r in language.identify(clashing(docs), sample).collect()}
    texts = texts_of(docs)
    assert {i for i, p in got.items() if p == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t)}


def test_fractions_and_powers_are_no_letters(spark):
    rows = spark.createDataFrame([(1, "½ ² ٣"), (2, "½ é")], "doc_id long, text string")
    assert [r.doc_id for r in language.with_letters(rows).collect()] == [2]


def test_pipeline_on_odd_and_empty_tables(spark, docs):
    for table in (docs, spark.createDataFrame([], SCHEMA)):
        step = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            step = stage(spark, step, "")
            assert step.columns == table.columns
        assert (corpus_pipeline.STAGES[-1][1](spark, step, "").count() > 0) == (table is docs)


def test_pipeline_keeps_columns_named_like_its_own(spark, docs):
    wide = clashing(docs).selectExpr("*", "doc_id AS _id", "'x' AS _copies", "'y' AS `a.b`")
    step = wide
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, "")
    rows = step.collect()
    assert step.columns == wide.columns and rows
    assert all(r.score == r.text_sha256 == r.lang_pred == "extra" and r._id == r.doc_id and r["a.b"] == "y" for r in rows)
