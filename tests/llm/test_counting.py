"""Token counts, phrases and shared beginnings against plain versions of the same."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchpulse.llm import collocations, conversations, transducer
from matchpulse.llm.common import LOWER, UPPER
from tests.llm.rows import SCHEMA, clashing, odd_documents, sentence


@pytest.fixture(scope="module")
def counter():
    return transducer.Transducer(transducer.word_vocabulary(transducer.default_word_vocabulary()))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(transducer.default_word_vocabulary())


def lengths(tokenizer, texts):
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_equal_the_tokenizers(counter, tokenizer):
    luck = random.Random(5)
    letters = "aeinorst" * 4 + "xz'’!?-_ .0123 éüßñΣİ\n\t ́漢字🙂½"
    texts = ["", "don't 's ''s 5's's!'s", "<|endoftext|>x<|endoftext|> <|startoftext", "≯<|endoftext|≯", "ΑΣ ΑΣΑ", "a" * 5000,
             *("".join(luck.choices(letters, k=luck.randint(1, 900))) for _ in range(400)),
             *(c * n for c in "aeio=-_#" for n in (63, 64, 255, 256, 257, 1000))]
    assert counter.count(texts).tolist() == lengths(tokenizer, texts)


def test_a_full_table_starts_anew(tokenizer, monkeypatch):
    monkeypatch.setattr(transducer, "TABLE_BITS", 12)
    small = transducer.Transducer(transducer.word_vocabulary(transducer.default_word_vocabulary()))
    for seed in range(8):
        text = [sentence(seed, 150)]
        assert small.count(text).tolist() == lengths(tokenizer, text)


def test_token_counts_of_odd_documents(spark, tokenizer):
    docs = clashing(odd_documents(spark))
    rows = transducer.count_tokens(docs, transducer.word_vocabulary(transducer.default_word_vocabulary()), most=1000).collect()
    assert [r.n_tokens for r in rows] == lengths(tokenizer, [r.text or "" for r in rows])
    assert set(docs.columns) < set(rows[0].asDict()) and len(rows) == docs.count()


def test_vocabularies_without_word_ends_are_refused():
    with pytest.raises(ValueError):
        transducer.word_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_collocations(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in total.items():
        often = {p: a for p, a in found[lang].items() if a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    # Small limits make containers burst and subtrees leave early.
    monkeypatch.setattr(collocations, "BURST", 20)
    monkeypatch.setattr(collocations, "FULL", 300)
    monkeypatch.setattr(collocations, "MOST_WORDS", 100)
    luck, words = random.Random(8), "the of Cat sat mat; on. a b c é —x".split()
    rows = [(luck.choice(["en", "fr", None]), " ".join(luck.choices(words, k=luck.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", "a " * 500), ("de", "once only"), ("en", " \t\r\n.;. ")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations.collocations(collocations.count_phrases(clashing(docs), least=5), top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 40)


def test_no_documents_have_no_collocations(spark):
    assert not collocations.collocations(collocations.count_phrases(spark.createDataFrame([], SCHEMA))).collect()


def test_matching_parentheses():
    luck = random.Random(1)
    for size in (1, 2, 31, 33, 500, 3000):
        opens, depth = [], 0
        while len(opens) < 2 * size:
            left = 2 * size - len(opens)
            opens.append(int(depth == 0 or depth < left and luck.random() < 0.6))
            depth += 2 * opens[-1] - 1
        held, want = [], {}
        for i, open_ in enumerate(opens):
            if open_:
                held.append(i)
            else:
                want[held.pop()] = i
        at = np.array(sorted(want))
        assert conversations.Parentheses(np.array(opens)).find_close(at).tolist() == [want[i] for i in at]


def plain_beginnings(paths):
    """From a dict of conversations, each a list of (role, text)."""
    through, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in paths.items():
        for k in range(len(turns) + 1):
            through[tuple(turns[:k])].append(c)
    for p in through:
        if p:
            children[p[:-1]].append(p)
    out = []
    for p in sorted(through, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = (len(through[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(saved[k] for k in children[p])
        ends = ",".join(str(c) for c in sorted(through[p]) if len(paths[c]) == len(p))
        out.append((len(p), min(through[p]), min(through[p[:-1]]) if p else None, len(through[p]), len(children[p]), leaves[p],
                    saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [25, 250_000])
def test_shared_beginnings_equal_plain_counts(spark, shard_turns):
    # The turns are made up for the test: few different ones, so that conversations share beginnings.
    luck = random.Random(4)
    paths = {c: [(luck.choice(["user", ""]), luck.choice(["", "hé", "yes", "no no"])) for _ in range(luck.randint(0, 5))]
             for c in range(150)}
    paths |= {c: [("user", "hello"), ("", "hi")] for c in range(900, 1000)} | {2000: [("user", "x" * i) for i in range(300)]}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in paths.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, 0 if (role, text) == (None, None) and i is None else i, role, text) for c, i, role, text in rows]
    rows += [(c, None, None, None) for c in paths]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = conversations.shared_beginnings(clashing(turns), shard_turns=shard_turns).collect()
    assert sorted(map(tuple, found), key=str) == plain_beginnings(paths)


def test_no_turns_have_no_beginnings(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert not conversations.shared_beginnings(turns).collect()
