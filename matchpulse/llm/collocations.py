"""Mining phrases whose words occur together far more often than apart, with exact counts.

Each task counts windows of up to five words in a HAT-trie (Askitis and Sinha, 2007): a shallow trie over
word ids whose leaves are hash containers.  Rare first words share a container; when it is large it bursts, and frequent
ones get subtrees of their own.  When the trie is full, its largest subtrees leave as sorted runs.  Spark deals the runs to partitions by the first three words, where they
are merged.  A phrase's count is the sum over all windows that begin with it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.llm.columns import equal_spans, from_planes, pair_names, planes
from matchpulse.llm.common import LOWER, UPPER, arrow_rows, stored

LONGEST = 5
BURST, FULL, MOST_WORDS = 1 << 16, 600_000, 1 << 18
ID_BITS = 21  # a trie is emptied long before it has so many ids
BREAK = b"."
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_TRANSLATE = bytes.maketrans((UPPER + _BREAKS).encode(), LOWER.encode() + BREAK * len(_BREAKS))


def words_of(text: str) -> list[bytes]:
    """A text's words, A-Z in lower case, with a full stop wherever punctuation or a line's end divides them."""
    return text.encode().translate(_TRANSLATE).replace(BREAK, b" . ").split()


def numbered(first: bytes) -> defaultdict:
    """A dict that gives each new word the next number, ``first`` having 0."""
    ids = defaultdict(count().__next__)
    ids[first]
    return ids


def ids_of(words: Iterable[bytes], ids: defaultdict, size: int) -> np.ndarray:
    return np.fromiter(map(ids.__getitem__, words), np.int64, size)


def _packed(windows: np.ndarray) -> list[bytes]:
    return np.ascontiguousarray(windows, dtype=">u4").view(f"V{4 * windows.shape[1]}").ravel().tolist()


class PhraseTrie:
    """Counts of word windows.  ``subtrees`` maps frequent first words to the counts of what follows; the others share."""

    def __init__(self):
        self.ids = numbered(BREAK)
        self.subtrees: defaultdict[int, Counter] = defaultdict(Counter)
        self.shared: Counter = Counter()
        self.bursts_at = BURST

    @property
    def size(self) -> int:
        return len(self.shared) + sum(map(len, self.subtrees.values()))

    def add(self, words: list[bytes]) -> None:
        """Count the window that starts at each word and ends after five words or at the next break."""
        found = np.zeros(len(words) + LONGEST, dtype=np.int64)
        found[:len(words)] = ids_of(words, self.ids, len(words))
        windows, unbroken = np.zeros((len(words), LONGEST), dtype=">u4"), np.ones(len(words), dtype=bool)
        for k in range(LONGEST):
            unbroken &= found[k:k + len(words)] != 0
            windows[unbroken, k] = found[k:k + len(words)][unbroken]
        own = np.zeros(len(self.ids), dtype=bool)
        own[list(self.subtrees)] = True
        first = found[:len(words)]
        self.shared.update(_packed(windows[(first != 0) & ~own[first]]))
        rows = np.flatnonzero(own[first])
        rows = rows[np.argsort(first[rows], kind="stable")]
        rest = _packed(windows[rows, 1:])
        for a, b in zip(*equal_spans(first[rows]), strict=True):
            self.subtrees[int(first[rows[a]])].update(rest[a:b])
        if len(self.shared) > self.bursts_at:
            self._burst()

    def _burst(self) -> None:
        """Give the first words that fill much of the shared container subtrees of their own."""
        first = np.frombuffer(b"".join(self.shared), dtype=">u4").reshape(-1, LONGEST)[:, 0].astype(np.int64)
        often = np.bincount(first) > BURST // 64
        kept: Counter = Counter()
        for (key, n), word in zip(self.shared.items(), first.tolist(), strict=True):
            if often[word]:
                self.subtrees[word][key[4:]] = n
            else:
                kept[key] = n
        self.shared, self.bursts_at = kept, len(kept) + BURST

    def spill(self, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until at most ``keep`` entries are left, as one sorted run."""
        windows, counts = [np.zeros((0, LONGEST), np.int64)], [np.zeros(0, np.int64)]
        for word in sorted([None, *self.subtrees], key=lambda w: len(self.shared if w is None else self.subtrees[w]), reverse=True):
            if self.size <= keep:
                break
            if word is None:
                found, prefix = self.shared, []
                self.shared, self.bursts_at = Counter(), BURST
            else:
                found, prefix = self.subtrees.pop(word), [word]
            part = np.empty((len(found), LONGEST), dtype=np.int64)
            part[:, :len(prefix)] = prefix
            part[:, len(prefix):] = np.frombuffer(b"".join(found), dtype=">u4").reshape(len(found), -1)
            windows.append(part)
            counts.append(np.fromiter(found.values(), np.int64, len(found)))
        windows, counts = np.concatenate(windows), np.concatenate(counts)
        a, b, c, d, e = windows.T
        order = np.lexsort((d << ID_BITS | e, a << 2 * ID_BITS | b << ID_BITS | c))
        return windows[order], counts[order]


def with_short_phrases(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single words and pairs with their sums, then all windows of three words or more.

    Words and pairs have too many different continuations to be summed up after they are dealt.
    """
    out = []
    for k in (1, 2):
        rows = windows[:, k - 1] != 0
        part, n = windows[rows], counts[rows]
        starts, _ = equal_spans(*(part[:, i] for i in range(k)))
        short = np.zeros((len(starts), LONGEST), np.int64)
        short[:, :k] = part[starts, :k]
        out.append((short, np.add.reduceat(n, starts) if len(starts) else n))
    long = windows[:, 2] != 0
    out.append((windows[long], counts[long]))
    return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


def _count_windows(groups: int):
    def dealt(lang: str, trie: PhraseTrie, keep: int) -> Iterator[pd.DataFrame]:
        windows, counts = with_short_phrases(*trie.spill(keep))
        names = np.array(list(trie.ids), dtype=object)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
        hashes[0] = 0
        name = pair_names(pair_names(hashes[windows[:, 0]], hashes[windows[:, 1]]), hashes[windows[:, 2]])
        to = ((name >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
        order, packer = np.argsort(to, kind="stable"), zstandard.ZstdCompressor(level=1)
        out = []
        for a, b in zip(*equal_spans(to[order]), strict=True):
            rows = order[a:b]
            used, local = np.unique(windows[rows], return_inverse=True)
            if len(used) and used[0] != 0:
                used, local = np.append(0, used), local + 1
            parts = (b" ".join(names[used[1:]].tolist()), planes(np.ascontiguousarray(local.reshape(-1).astype("<u4"))),
                     planes(counts[rows].astype("<i8")))
            out.append((lang, to[rows[0]], *map(packer.compress, parts)))
        yield pd.DataFrame(out, columns=["lang", "to", "words", "windows", "counts"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)

        def add(lang: str, words: list[bytes]) -> Iterator[pd.DataFrame]:
            tries[lang].add(words)
            if sum(t.size for t in tries.values()) > FULL:
                largest = max(tries, key=lambda name: tries[name].size)
                yield from dealt(largest, tries[largest], tries[largest].size // 4)
                if len(tries[largest].ids) > MOST_WORDS:  # the ids go too
                    yield from dealt(largest, tries.pop(largest), 0)

        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                held: list[bytes] = []
                for text in texts:
                    held += words_of(text)
                    held.append(BREAK)
                    if len(held) > 200_000:
                        yield from add(lang, held)
                        held = []
                yield from add(lang, held)
        for lang, trie in tries.items():
            yield from dealt(lang, trie, 0)

    return run


def _merge_runs(least: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = numbered(b"")
        windows, counts, packer = [], [], zstandard.ZstdDecompressor()
        for row in zip(rows["words"], rows["windows"], rows["counts"], strict=True):
            words, local, n = (packer.decompress(bytes(part)) for part in row)
            known = [b"", *words.split(b" ")]
            to = ids_of(known, ids, len(known))
            windows.append(to[from_planes(local, "<u4")].reshape(-1, LONGEST))
            counts.append(from_planes(n, "<i8"))
        windows, counts = np.concatenate(windows), np.concatenate(counts)
        names, out = [w.decode() for w in ids], []
        single, pair = windows[:, 1] == 0, (windows[:, 1] != 0) & (windows[:, 2] == 0)
        out.append(([], int(counts[single].sum())))
        for rows_, lengths in ((single, (1,)), (pair, (2,)), (~single & ~pair, (3, 4, 5))):
            part, n = windows[rows_], counts[rows_]
            prefix = part[:, 0]
            for k in range(2, lengths[0] + 1):
                prefix = np.unique(prefix * len(ids) + part[:, k - 1], return_inverse=True)[1]
            for k in lengths:
                if k > lengths[0]:
                    longer = part[:, k - 1] != 0
                    part, n = part[longer], n[longer]
                    prefix = prefix[longer] * len(ids) + part[:, k - 1]
                _, at, prefix = np.unique(prefix, return_index=True, return_inverse=True)
                total = np.zeros(len(at), np.int64)
                np.add.at(total, prefix, n)
                often = total >= least
                out += [([names[i] for i in part[a, :k]], int(t)) for a, t in zip(at[often], total[often], strict=True)]
                # What begins with a rare phrase is at least as rare.
                part, n, prefix = part[often[prefix]], n[often[prefix]], prefix[often[prefix]]
        found = pd.DataFrame(out, columns=["words", "n"])
        found.insert(0, "lang", key[0])
        return found

    return run


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100) -> DataFrame:
    """Exact counts of all phrases of up to five words that occur ``least`` times or more in a language.

    Returns ``lang``, ``words`` (an array) and ``n``.  A row with no words holds the number of all words.  Phrases
    don't cross punctuation or line ends, and overlapping occurrences all count.  Null texts are empty, and a null language is
    ``und``.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = max(8, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 8_000_000)
    with arrow_rows(docs, 500):
        runs = docs.mapInPandas(_count_windows(groups), "lang string, to long, words binary, windows binary, counts binary")
        found = stored(runs.groupBy("lang", "to").applyInPandas(
            _merge_runs(least), "lang string, words array<string>, n long"), "phrases")
    totals = found.filter(F.size("words") == 0).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return found.filter(F.size("words") > 0).unionByName(totals)


def collocations(phrases: DataFrame, top: int = 2000, percent: int = 100) -> DataFrame:
    """Each language's ``top`` phrases of two words or more by score, from what ``count_phrases`` returned.

    The score of a cut into two parts is 1000 a n / (l r), rounded down: a, l and r count the phrase and its parts, and n all
    words.  The lowest-scoring cut decides, the first of several.  A phrase is left out if a longer one that contains it
    occurs at least ``percent`` percent as often.  Ties are ordered by count, then by the phrase's bytes.
    """
    joined = F.array_join("words", " ")
    counts = phrases.filter(F.size("words") > 0).select("lang", joined.alias("phrase"), "words", F.col("n").alias("a"))
    totals = phrases.filter(F.size("words") == 0).select("lang", "n")
    whole = F.size("words")
    # Each longer phrase also covers one that is shorter by a word, so these suffice to find all covered ones.
    covers = counts.filter(whole > 2).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.array_join(F.slice("words", 1, whole - 1), " "), F.array_join(F.slice("words", 2, whole - 1), " "))).alias("phrase"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = counts.filter(whole > 1).join(covers, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), whole - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, whole), " ").alias("right"))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "times": name}), ["lang", side])
    wide = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})")
    scored = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = F.desc("score"), F.desc("a"), "phrase"
    # The best of each of many parts come first, so that no language's phrases meet in one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
