"""Counting tokens with a word-level BPE vocabulary compiled into a finite-state transducer.

The transducer reads a word byte by byte.  Its transitions carry the number of tokens that are settled
by then, so a text's count is a sum and no token is ever built (after Berglund and others, "Constructing a BPE
Tokenization DFA", 2024).  States are added when a text first needs them; a full table is started anew.

A batch of texts is one sequence of symbols, cut into chunks that are all read at once.  A chunk's state
map says where it ends and what it counts for the states it may start in.  A scan over the chunks composes the
maps: where a chunk ends in a state that the next map lacks, that state is added.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from matchpulse.llm.common import kept_by_worker

LETTER, NUMBER, SPACE, OTHER = range(4)
LAST = 256  # marks the last byte of a word
CHUNK, LEAD = 256, 32
TABLE_BITS = 21
_FREE = -1


def word_vocabulary(path: str) -> str:
    """The part of a tokenizer file that counting needs, to be sent to the executors, who may not see the path."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>":
        raise ValueError(f"{path} is not a BPE vocabulary with word ends")
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return json.dumps({"merges": merges, "added": [t["content"] for t in content["added_tokens"]]})


def default_word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Letter, number, white space or other, for each code point, and whether Python doesn't know it.

    Python's character tables may be older than the tokenizer library's, which then decides.
    """
    names = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
    kinds = np.full(len(names), OTHER, dtype=np.uint8)
    kinds[np.char.startswith(names, "L")] = LETTER
    kinds[np.char.startswith(names, "N")] = NUMBER
    kinds[[c for c in range(0x3100) if regex.match(r"\p{White_Space}", chr(c))]] = SPACE
    unknown = names == "Cn"
    new = np.flatnonzero(unknown[:0x40000])
    points = "".join(map(chr, new.tolist()))
    for kind, pattern in ((LETTER, r"[^\p{L}]+"), (NUMBER, r"[^\p{N}]+")):
        for _, (a, b) in Split(Regex(pattern), "removed").pre_tokenize_str(points):
            kinds[new[a:b]] = kind
    return kinds, unknown


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def normalised(text: str, unknown: np.ndarray) -> str:
    """Composed characters in lower case, each by itself (a final sigma is no special case)."""
    if text.isascii():
        return text.lower()
    if unknown[code_points(text)].any():
        return Lowercase().normalize_str(NFC().normalize_str(text))
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_symbols(text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, the last of each marked, and for each the character of ``text`` it belongs to.

    Words are runs of letters, single numbers, runs of other characters, and English endings such as 's.
    """
    codes = code_points(text)
    kind = kinds[codes]
    before = np.concatenate([[SPACE], kind[:-1]]) if len(kind) else kind
    start = (kind != before) | (kind == NUMBER)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        size = len(ending) + 1
        fits = (codes[:max(0, len(codes) - size + 1)] == ord("'"))
        at = np.flatnonzero(fits)
        for i, letter in enumerate(ending, 1):
            at = at[codes[at + i] == ord(letter)]
        at = at[before[at] != OTHER]
        start[at + 1] = False
        after = at + size
        start[after[after < len(start)]] = True
    end = np.concatenate([start[1:] | (kind[1:] == SPACE), [True]]) if len(kind) else start
    if text.isascii():
        data, owner, last = codes.astype(np.int64), np.arange(len(codes)), end
    else:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.int64)
        first = (data & 0xC0) != 0x80
        owner = np.cumsum(first) - 1
        last = end[owner] & np.concatenate([first[1:], [True]])
    inside = kind[owner] != SPACE
    return (data + LAST * last)[inside], owner[inside]


class Transducer:
    """Token counts of symbol sequences; built once in each Python worker."""

    def __init__(self, content: str):
        # The file writes each byte as one character: printable ones as they are, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(other)}

        def symbols(token: str) -> str:
            body = token.removesuffix("</w>")
            out = "".join(byte[c] for c in body)
            return out if body == token else out[:-1] + chr(ord(out[-1]) + LAST)

        self.kinds, self.unknown = character_kinds()
        content = json.loads(content)
        self.ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(content["merges"])}
        self.known = {a + b for a, b in self.ranks} | {chr(c) for c in range(2 * LAST)}
        self.beginnings = {t[:i] for t in self.known for i in range(1, len(t))}
        self.added = regex.compile("|".join(map(regex.escape, content["added"])) or r"(?!)")
        self.adjacent: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [("", ((0, "", 0),))]
        self.numbers = {self.states[0]: 0}
        self.keys = np.full(1 << TABLE_BITS, _FREE, dtype=np.int64)
        self.steps = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        self.filled = 0

    def merged(self, text: str) -> list[str]:
        """The tokens of a short symbol sequence, by applying the merges in their order."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when they stand side by side; then they do in any word."""
        found = self.adjacent.get((left, right))
        if found is None:
            if len(self.adjacent) > 1 << 20:
                self.adjacent.clear()
            found = self.adjacent[left, right] = self.merged(left + right) == [left, right]
        return found

    def _step(self, state: int, symbol: int) -> int:
        """The next state and, in the low 8 bits, the number of tokens that become certain.

        A state holds the bytes since the earliest place at which a token may still begin, and for each such
        place the token that ends there and the number of tokens before, less the least of these numbers.
        """
        text, places = self.states[state]
        text += chr(symbol)
        token, n = next((text[at:], n + 1) for at, before, n in places
                        if text[at:] in self.known and (not before or self._may_follow(before, text[at:])))
        if symbol >= LAST:
            return n
        places = [p for p in places if text[p[0]:] in self.beginnings] + [(len(text), token, n)]
        first, least = places[0][0], min(p[2] for p in places)
        new = text[first:], tuple((at - first, before, n - least) for at, before, n in places)
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        return number << 8 | least

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The steps of many states at once."""
        keys = states << 9 | symbols
        slots = self._slots(keys)
        open_ = np.flatnonzero(self.keys[slots] != keys)
        while len(open_):  # look in the next slot, up to a free one
            free = self.keys[slots[open_]] == _FREE
            for i in open_[free].tolist():
                self._add(int(keys[i]))
            rest = open_[~free]
            slots[rest] = (slots[rest] + 1) & (1 << TABLE_BITS) - 1
            open_ = open_[self.keys[slots[open_]] != keys[open_]]
        return self.steps[slots]

    def _add(self, key: int) -> None:
        slot = int(self._slots(np.array([key]))[0])
        while self.keys[slot] != _FREE:
            if self.keys[slot] == key:
                return
            slot = (slot + 1) & (1 << TABLE_BITS) - 1
        self.steps[slot] = self._step(key >> 9, key & 511)
        self.keys[slot] = key
        self.filled += 1

    def emitted(self, symbols: np.ndarray) -> np.ndarray:
        """For each symbol, the tokens that become certain with it."""
        if self.filled > 1 << TABLE_BITS - 1:
            self._reset()
        chunks = -(-len(symbols) // CHUNK)
        padded = np.full((chunks + 1) * CHUNK, LAST + ord(" "), dtype=np.int64)
        padded[CHUNK:CHUNK + len(symbols)] = symbols
        columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
        counts = np.zeros((CHUNK, chunks), dtype=np.uint8)
        # The state in which a chunk starts is that after the symbols just before it, in nearly all cases.
        entry = np.zeros(chunks, dtype=np.int64)
        for row in columns[CHUNK - LEAD:, :-1]:
            entry = self.follow(entry, row) >> 8
        leaves, todo = np.zeros(chunks, dtype=np.int64), np.arange(chunks)
        while len(todo):
            state = entry[todo]
            for i in range(CHUNK):
                step = self.follow(state, columns[i, todo + 1])
                state = step >> 8
                counts[i, todo] = step & 255
            leaves[todo] = state
            begins = np.concatenate([[0], leaves[:-1]])
            todo = np.flatnonzero(begins != entry)
            entry[todo] = begins[todo]
        return counts.T.reshape(-1)[:len(symbols)]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        total, parts, owner = np.zeros(len(texts), dtype=np.int64), [], []
        for i, text in enumerate(texts):
            if "<" in text and (marks := self.added.findall(text)):
                total[i] += len(marks)
                pieces = self.added.split(text)
            else:
                pieces = [text]
            parts += [normalised(p, self.unknown) for p in pieces]
            owner += [i] * len(pieces)
        symbols, place = word_symbols(" ".join(parts), self.kinds)
        if len(symbols):
            ends = np.cumsum([len(p) + 1 for p in parts])
            sums = np.concatenate([[0], np.cumsum(self.emitted(symbols), dtype=np.int64)])
            upto = sums[np.searchsorted(place, ends)]
            np.add.at(total, owner, np.diff(upto, prepend=0))
        return total


def pieces_of(text: str, most: int) -> Iterator[str]:
    """A long text in parts of about ``most`` characters, cut at blanks, where no token crosses."""
    start = 0
    while len(text) - start > most and (cut := text.find(" ", start + most)) >= 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", count_col: str = "n_tokens",
                 most: int = 1 << 20) -> DataFrame:
    """Add the number of tokens in each text, without begin or end tokens.

    Null and empty texts have none.  The vocabulary's added tokens, such as an end-of-text marker, count one each where
    a text contains them.  All other columns stay; one named ``count_col`` is replaced.  Rows don't move between tasks.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = kept_by_worker(("transducer", vocabulary), lambda: Transducer(vocabulary))
        for texts in batches:
            counts, held, owner, size = np.zeros(len(texts), dtype=np.int64), [], [], 0
            for i, text in enumerate(texts):
                for piece in pieces_of(text or "", most):
                    held.append(piece)
                    owner.append(i)
                    size += len(piece)
                    if size >= most:
                        np.add.at(counts, owner, model.count(held))
                        held, owner, size = [], [], 0
            if held:
                np.add.at(counts, owner, model.count(held))
            yield pd.Series(counts)

    return docs.withColumn(count_col, count(F.col(text_col)))
