"""Removing byte strings that an earlier document already has, by distributed prefix doubling.

A repeat of ``length`` bytes is found through ever longer names.  Names of 1, 2, 4, ... bytes are made
by pairing, so equal strings have equal names everywhere.  Of all windows of ``length`` bytes, those with the same
smallest 24-byte name next to each other form a run.  Spark regroups runs by that name; runs whose name is unique
to a document go no further.  A run that an earlier document has in full is removed at once, and only
the rest of those that share a name are ranked again by the names of their whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.columns import (
    dealt, equal_spans, gathered, names_of_length, pair_names, place_of, sliding_places, stretches)
from matchpulse.llm.common import arrow_rows, stored

SAMPLE = 24
BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
#: A run of windows: its document's id and text digest, the first window's start, and the number of windows.
PLACE = {"doc": "<i8", "text_key": "<u4", "start": "<i4", "count": "<i4"}
RUN = {"name": "<u4", "content": "<u8", **PLACE}
WINDOWS = {"window": "<u8"}


def _schema(*names: str) -> str:
    return "to long, open boolean, " + ", ".join(f"{n} binary" for n in names)


def _first_docs(*keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by keys (the last one first) and document, and in that order the first document of each record's group."""
    order = np.lexsort((doc, *keys))
    starts, ends = equal_spans(*(k[order] for k in keys))
    return order, np.repeat(doc[order][starts], ends - starts)


def _runs(parts: list[tuple], length: int) -> dict[str, np.ndarray]:
    """Runs of a few stretches of text."""
    sizes = np.array([len(p[2]) for p in parts])
    whole = np.frombuffer(b"".join(p[2] for p in parts), dtype=np.uint8)
    if len(whole) < length:
        return {n: np.zeros(0, k) for n, k in RUN.items()}
    sampled, windows = names_of_length(BYTES[whole], SAMPLE, length)
    place = sliding_places(sampled, length - SAMPLE + 1)
    owner = np.repeat(np.arange(len(parts)), sizes)[:len(place)]
    ends = np.cumsum(sizes)
    place = np.where(np.arange(len(place)) + length <= ends[owner], place, -1)  # else it crosses into the next text
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    first, last = first[place[first] >= 0], last[place[first] >= 0]
    of = owner[first]
    keys, offsets = [p[0] for p in parts], np.array([p[1] for p in parts])
    return {"name": sampled[place[first]], "content": pair_names(windows[first], windows[last]),
            "doc": np.array([k[0] for k in keys], "<i8")[of], "text_key": np.array([k[1] for k in keys], "<u4")[of],
            "start": (first - (ends - sizes)[of] + offsets[of]).astype("<i4"), "count": (last - first + 1).astype("<i4")}


def _places(found: dict[str, np.ndarray], rows: np.ndarray, groups: int, open_: bool = False) -> pd.DataFrame:
    """Runs on their way to the group of documents that holds their text."""
    fields = {n: found[n][rows] for n in PLACE}
    return dealt(place_of(fields["doc"], groups), fields, open=open_)


def _cut_runs(length: int, name_groups: int, text_groups: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[dict[str, np.ndarray]] = []

        def flush() -> Iterator[pd.DataFrame]:
            found = {n: np.concatenate([h[n] for h in held]) for n in held[0]}
            held.clear()
            order, first = _first_docs(found["content"], found["name"], doc=found["doc"])
            # What the smallest document of this task also has is settled here, so that a text with very
            # many copies sends one record from each task.
            settled = np.zeros(len(order), dtype=bool)
            settled[order] = found["doc"][order] != first
            yield _places(found, settled, text_groups).assign(to=lambda r: -1 - r["to"], name=b"", content=b"")
            group = (found["name"] >> np.uint64(32)) % np.uint64(name_groups)
            found["name"] = found["name"].astype("<u4")
            yield dealt(group[~settled], {n: found[n][~settled] for n in RUN}, open=False)

        texts = (((doc, xxhash.xxh32_intdigest(data)), data) for rows in batches
                 for doc, data in zip(rows["doc"], map(bytes, rows["data"]), strict=True))
        for parts in stretches(texts, 1 << 19, length - 1):
            held.append(_runs(parts, length))
            if sum(len(h["doc"]) for h in held) > 1_000_000:
                yield from flush()
        if held:
            yield from flush()

    return run


def _compare_runs(text_groups: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows.assign(to=-1 - rows["to"])[["to", "open", *PLACE]]
        found = gathered(rows, RUN)
        order, first = _first_docs(found["content"], found["name"], doc=found["doc"])
        found = {n: v[order] for n, v in found.items()}
        repeat = found["doc"] != first
        # A name whose contents start in different documents: their windows are compared one by one.
        starts, ends = equal_spans(found["name"])
        mixed = np.minimum.reduceat(first, starts) != np.maximum.reduceat(first, starts) if len(first) else repeat
        open_ = ~repeat & np.repeat(mixed, ends - starts)
        return pd.concat([_places(found, repeat, text_groups), _places(found, open_, text_groups, open_=True)])

    return run


def _texts(rows: pd.DataFrame) -> dict[tuple[int, int], bytes]:
    return {(d, xxhash.xxh32_intdigest(t)): t for d, t in zip(rows["doc"], map(bytes, rows["data"]), strict=True)}


def _name_windows(length: int, name_groups: int):
    """Names of all windows of the open runs, dealt by the name they share."""
    def run(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, out = gathered(rows, PLACE), []
        if not len(found["doc"]):
            return pd.DataFrame(columns=["to", "open", *PLACE, *WINDOWS])
        held = _texts(texts)
        order = np.lexsort((found["start"], found["text_key"], found["doc"]))
        found = {n: v[order] for n, v in found.items()}
        whole = np.frombuffer(b"".join(held.values()) + bytes(2 * length), dtype=np.uint8)
        begins = dict(zip(held, np.cumsum([0, *map(len, held.values())]).tolist(), strict=False))
        at = np.array([begins[k] for k in zip(found["doc"].tolist(), found["text_key"].tolist(), strict=True)]) + found["start"]
        most = length - SAMPLE + 1
        for a in range(0, len(at), 20_000):
            part = slice(a, a + 20_000)
            names = names_of_length(BYTES[whole[at[part, None] + np.arange(length + most - 1)]], length)[0]
            inside = np.arange(most) < found["count"][part, None]
            names, row = names[inside], np.nonzero(inside)[0]
            step = np.nonzero(inside)[1]
            out.append({"window": names, "doc": found["doc"][part][row], "text_key": found["text_key"][part][row],
                        "start": (found["start"][part][row] + step).astype("<i4"), "count": np.ones(len(row), "<i4")})
        fields = {n: np.concatenate([o[n] for o in out]) for n in (*PLACE, *WINDOWS)}
        return dealt((fields["window"] >> np.uint64(32)) % np.uint64(name_groups), fields, open=False)

    return run


def _compare_windows(text_groups: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = gathered(rows, PLACE | WINDOWS)
        order, first = _first_docs(found["window"], doc=found["doc"])
        repeat = np.sort(order[found["doc"][order] != first])
        return _places(found, repeat, text_groups)

    return run


def _remove(length: int):
    def run(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = gathered(rows, PLACE)
        order = np.lexsort((found["start"], found["text_key"], found["doc"]))
        doc, key, start, count = (found[n][order] for n in PLACE)
        spans = {(int(doc[a]), int(key[a])): (start[a:b].astype(np.int64), start[a:b].astype(np.int64) + count[a:b] + length - 1)
                 for a, b in zip(*equal_spans(doc, key), strict=True)}
        out = []
        for d, text in zip(texts["doc"], map(bytes, texts["data"]), strict=True):
            begin, end = spans.get((d, xxhash.xxh32_intdigest(text)), (np.zeros(0, np.int64),) * 2)
            reach = np.maximum.accumulate(end) if len(end) else end
            apart = np.concatenate([[True], begin[1:] > reach[:-1]]) if len(end) else np.zeros(0, bool)
            lows, highs = begin[apart], reach[np.concatenate([apart[1:], [True]])] if len(end) else end
            kept, at = [], 0
            for a, b in zip(lows.tolist(), highs.tolist(), strict=True):
                kept.append(text[at:a])
                at = b
            out.append((d, len(text), [{"start": a, "end": b} for a, b in zip(lows.tolist(), highs.tolist(), strict=True)],
                        b"".join([*kept, text[at:]])))
        return pd.DataFrame(out, columns=["doc", "n_bytes", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """One row per document: ``n_bytes``, the ``removed`` spans (start, end) and the ``kept`` bytes.

    Every byte goes that is covered by a string of ``length`` bytes (32 to 64) which also starts in a document with a
    smaller id.  Strings are judged on the input, and none crosses from one document to another.  Null texts are empty;
    a null id orders first; rows that repeat an id don't count as earlier than one another.
    """
    if not 32 <= length <= 64:
        raise ValueError("length must lie between 32 and 64 bytes")
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    text_groups, name_groups = max(8, size // 6_000_000), max(8, size // 12_000_000)

    @F.pandas_udf("long")
    def place(doc: pd.Series) -> pd.Series:
        return pd.Series(place_of(doc.to_numpy(np.int64), text_groups))

    with arrow_rows(docs, 300):
        runs = docs.mapInPandas(_cut_runs(length, name_groups, text_groups), _schema(*RUN))
        ranked = stored(runs.groupBy("to").applyInPandas(_compare_runs(text_groups), _schema(*PLACE)), "repeated-runs")
        # Both uses of the texts by group read one shuffle.
        texts = docs.withColumn("to", place("doc")).groupBy("to")
        windows = texts.cogroup(ranked.filter("open").groupBy("to")).applyInPandas(
            _name_windows(length, name_groups), _schema(*PLACE, *WINDOWS))
        single = windows.groupBy("to").applyInPandas(_compare_windows(text_groups), _schema(*PLACE))
        repeats = ranked.filter("NOT open").unionByName(single)
        kept = texts.cogroup(repeats.groupBy("to")).applyInPandas(
            _remove(length), "doc long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
        return stored(kept.withColumnRenamed("doc", id_col), "without-repeats")
