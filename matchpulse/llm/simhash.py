"""Near-duplicate documents by SimHash, searched with pivot distance tables.

Fingerprints within the distance agree on at least half of six blocks of bits, so each
choice of three blocks deals the fingerprints into buckets, and no pair is missed.  In a
bucket, a table holds every fingerprint's Hamming distances to fixed reference fingerprints.
By the triangle inequality, two fingerprints whose distances to one reference differ by more
than the limit can't be linked: sorted by the first reference, most pairs are never formed,
the other references discard more, and the true distance is computed for the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import arrow_rows, stored
from matchpulse.llm.graph import components

BLOCKS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
REFERENCES = np.array([xxhash.xxh64_intdigest(f"reference {i}") for i in range(12)], dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half of their hashes set it.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer words than a
    shingle is hashed whole; one without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    stops = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts, stops, strict=False)),
                         dtype=np.uint64, count=len(stops))
    # Bit s of each byte, summed as eight one-byte counters in blocks that can't overflow.
    blocks = np.arange(0, len(hashes), 255)
    counts = np.array([np.add.reduceat(hashes >> np.uint64(s) & _LANES, blocks).view(np.uint8).reshape(-1, 8)
                       .sum(axis=0, dtype=np.int64) for s in range(8)])
    bits = (2 * counts > len(hashes)).astype(np.uint8)  # [bit in byte, byte]
    return int.from_bytes(np.packbits(bits, axis=0, bitorder="little").tobytes(), "little")


def _find(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def _links_in(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links that connect whatever is within ``most`` bits in each bucket; rows are sorted by bucket and first distance."""
    prints, ids = rows["print"].to_numpy().view(np.uint64), rows["id"].to_numpy()
    bucket = np.concatenate([[0], np.cumsum((np.diff(rows["choice"]) != 0) | (np.diff(rows["key"]) != 0))])
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    parent, root, found = list(range(len(ids))), np.arange(len(ids)), []
    left, step = np.arange(len(ids)), 0
    while len(left):
        step += 1
        left = left[left + step < len(ids)]
        right = left + step
        left = left[(bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= most)]
        a = left[root[left] != root[left + step]]  # what is connected needn't be compared
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= most]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= most]
        for i in a.tolist():
            x, y = _find(parent, i), _find(parent, i + step)
            if x != y:
                parent[max(x, y)] = min(x, y)
                found.append((ids[i], ids[i + step]))
        if len(a):
            root = np.array(parent)
            while (root[root] != root).any():
                root = root[root]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _whole_buckets(most: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for rows in batches:
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            last = (rows["choice"] == rows["choice"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            kept = rows[last]
            if not last.all():
                yield _links_in(rows[~last], most)
        if kept is not None:
            yield _links_in(kept, most)

    return run


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   most: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints that differ in at most ``most`` (up to 3) bits are linked; a component's id is its smallest
    document id.  Equal fingerprints are searched once.  A row without an id gets its fingerprint's component,
    which is null if no other row has that fingerprint.
    """
    if not 0 <= most <= 3:
        raise ValueError("six blocks find all pairs up to 3 bits apart")

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.array([fingerprint(t, shingle) for t in rows["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"id": rows["id"], "print": values})

    with arrow_rows(docs, 500):
        printed = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                         .mapInPandas(prints, "id long, print long"), "fingerprints")
    distinct = printed.groupBy("print").agg(F.min("id").alias("id"))
    masks = [sum(((1 << e) - (1 << s)) for s, e in chosen) for chosen in combinations(BLOCKS, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    reference = int(REFERENCES[:1].view(np.int64)[0])
    dealt = distinct.filter("id IS NOT NULL").select(
        "print", "id", F.bit_count(F.col("print").bitwiseXOR(F.lit(reference))).alias("near"),
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "key"))
    with arrow_rows(docs, 50_000):
        links = stored(dealt.repartition("choice", "key").sortWithinPartitions("choice", "key", "near", "print")
                       .mapInPandas(_whole_buckets(most), "a long, b long"), "near-links")
    linked = components(links)
    named = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "id").alias("component_id"))
    return printed.join(named, F.col("print") == F.col("_print")).select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     most: int = 3) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = simhash_groups(docs, id_col, text_col, shingle, most)
    gone = stored(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), "near-copies")
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
