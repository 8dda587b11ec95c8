"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

For each language, a suffix automaton holds every substring of a sample of labelled text.  A text
is cut greedily into the longest phrases that the automaton knows; the language that needs the
fewest phrases, each weighted by the log of its sample's length, is the answer.  The automata of all
languages make one transition table, so a batch of texts is parsed against all of them at once, one
symbol a step.  Scripts with thousands of letters would make that table too wide, so rare letters are spelled with
three symbols each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import arrow_rows, stored

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
STRETCH = 4096
#: So many of the samples' most frequent letters are one symbol each; every other one is written as three.
COMMON = 160


def labelled_sample(docs: DataFrame, lang: str, text_col: str, id_col: str, rows: int = 120,
                    chars: int = 150) -> dict[str, str]:
    """Text to learn from: per language about ``rows`` labelled rows, ``chars`` characters from each.

    The rows are those with the smallest hashes, so the sample is spread over the corpus and is the same in
    every run.  It doesn't grow with the corpus.
    """
    labelled = docs.filter((F.col(lang) != UNDETERMINED) & (F.length(text_col) > 0))
    luck = F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) / F.lit(float(1 << 40))
    counts = labelled.groupBy(F.col(lang).alias("_lang")).agg(F.count("*").alias("_n"))
    some = labelled.join(F.broadcast(counts), F.col(lang) == F.col("_lang")).filter(luck * F.col("_n") < 2 * rows)
    start = F.greatest(F.lit(1), F.floor(F.length(text_col) / 2) - chars // 2).cast("int")
    pieces = some.select("_lang", luck.alias("luck"), F.col(text_col).substr(start, F.lit(chars)).alias("piece"))
    out: dict[str, list[str]] = {}
    for name, _, piece in sorted(pieces.collect()):
        if LETTER.search(piece) and len(out.setdefault(name, [])) < rows:
            out[name].append(piece)
    return {name: " ".join(p) for name, p in out.items() if p}


def _automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``; -1 where a state has none."""
    moves, link, length, last = [[-1] * width], [-1], [0], 0
    for c in text:
        new, p = len(moves), last
        moves.append([-1] * width)
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and moves[p][c] < 0:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:  # only a shorter ending goes on like this: it gets a state of its own
                moves.append(moves[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                twin = len(moves) - 1
                while p >= 0 and moves[p][c] == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = q = twin
            link[new] = q
        last = new
    return np.array(moves, dtype=np.int32)


class CrossParser:
    """Labels texts with one of the sampled languages."""

    def __init__(self, sample: dict[str, str]):
        self.sample, self.table = dict(sorted(sample.items())), None

    def __getstate__(self):
        return {"sample": self.sample, "table": None}  # the automata are built where they are used

    def _build(self) -> None:
        seen = Counter(c for t in self.sample.values() for c in t.lower() if LETTER.match(c))
        letters = sorted(seen, key=lambda c: (-seen[c], c))
        self.codes = np.zeros(0x110000, dtype=np.int32)  # 0: anything between words
        self.codes[[m.start() for m in LETTER.finditer("".join(map(chr, range(0x110000))))]] = 1  # in no sample: ends a phrase
        self.codes[[ord(c) for c in letters]] = np.arange(len(letters)) + 2
        own, rare = min(len(letters), COMMON) + 2, np.arange(max(0, len(letters) - COMMON))
        base = next(b for b in range(len(rare) + 1) if b ** 3 >= len(rare))
        self.spelling = np.full((len(letters) + 2, 3 if base else 1), -1, dtype=np.int32)
        self.spelling[:own, 0] = np.arange(own)
        for i in range(3 if base else 0):  # each place has symbols of its own
            self.spelling[own:, i] = own + i * base + rare // base ** (2 - i) % base
        self.width, tables, self.roots, self.cost = own + 3 * base, [], [], []
        for text in self.sample.values():
            codes, base = self._encode(text), sum(map(len, tables))
            own = _automaton(self._spelled(codes).tolist(), self.width)
            # Where no phrase goes on, ~state says that a new one began with this character.
            fresh = np.where(own[0] >= 0, own[0] + base, base)
            tables.append(np.where(own >= 0, own + base, ~fresh[None, :]).astype(np.int32))
            self.roots.append(base)
            self.cost.append(np.log2(len(codes) + 1))
        self.table = np.concatenate(tables).ravel()

    def _encode(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
        return codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]  # one gap between words

    def _spelled(self, codes: np.ndarray) -> np.ndarray:
        symbols = self.spelling[codes]
        return symbols[symbols >= 0]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text under each language.

        Long texts are parsed in stretches side by side; a stretch begins a new phrase.
        """
        if self.table is None:
            self._build()
        encoded = [self._encode(t) for t in texts]
        parts = [(i, self._spelled(c[k:k + STRETCH])) for i, c in enumerate(encoded) for k in range(0, len(c), STRETCH)]
        parts.sort(key=lambda p: -len(p[1]))
        phrases = np.zeros((len(texts), len(self.roots)))
        for k in range(0, len(parts), 2048):
            some = parts[k:k + 2048]
            lengths = np.array([len(c) for _, c in some])
            grid = np.zeros((len(some), lengths[0]), dtype=np.int32)
            for row, (_, c) in zip(grid, some, strict=True):
                row[:len(c)] = c
            grid = np.ascontiguousarray(grid.T)
            active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
            state = np.tile(np.array(self.roots, dtype=np.int32)[:, None], len(some))
            count = np.ones(state.shape, dtype=np.int32)
            for codes, n in zip(grid, active.tolist(), strict=True):
                moved = self.table[state[:, :n] * self.width + codes[:n]]
                broke = moved >> 31  # -1 where a phrase ended
                count[:, :n] -= broke
                state[:, :n] = moved ^ broke
            np.add.at(phrases, [i for i, _ in some], count.T)
        return phrases * np.array(self.cost) / np.maximum([len(c) for c in encoded], 1)[:, None]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; the score is how far the runner-up lies behind, from 0 to 1."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if rows and self.sample:
            bits, names = self.entropies([texts[i] for i in rows]), list(self.sample)
            best = bits.argmin(axis=1)
            ranked = np.sort(bits, axis=1)
            lead = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(rows))
            for i, b, s in zip(rows, best.tolist(), lead.tolist(), strict=True):
                out[i] = (names[b], s)
        return out


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text has a letter, in whatever language."""
    @F.pandas_udf("boolean")
    def lettered(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and LETTER.search(t)) for t in texts], dtype=bool)

    with arrow_rows(docs, 1000):
        return stored(docs.filter(lettered(text_col)), "texts-with-letters")


def identify(docs: DataFrame, sample: dict[str, str], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, judging its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is no
    sample.  Columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    parser = CrossParser(sample)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(parser.predict(batch.tolist()), columns=["lang_pred", "score"])

    with arrow_rows(docs, 1000):
        return stored(docs.withColumn("_said", predict(text_col)).select(*docs.columns, "_said.*"), "languages")
