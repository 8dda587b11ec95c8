"""Moving many small records between tasks as packed arrays, and naming strings by doubling.

A row of such a table holds thousands of records that go to the same group of keys, one binary
column for each field.  Spark deals and shuffles the rows; numpy reads the arrays inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

_U = np.uint64
_ODD, _MIX = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)


def place_of(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group of documents that each id belongs to."""
    return ((doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)


def planes(values: np.ndarray) -> bytes:
    """An array's bytes, all first bytes first: the rarely changing high bytes then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def equal_spans(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches over which all (sorted) keys stay the same."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], len(new))[:len(starts)]


def dealt(to: np.ndarray, fields: Mapping[str, np.ndarray], **fixed) -> pd.DataFrame:
    """One row for each distinct value of ``to``, with the fields of its records in their order."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    starts, ends = equal_spans(to)
    spans = list(zip(starts, ends, strict=True))
    columns = {name: [planes(values[a:b]) for a, b in spans] for name, values in
               ((n, v[order]) for n, v in fields.items())}
    return pd.DataFrame({"to": to[starts].astype(np.int64), **{k: [v] * len(spans) for k, v in fixed.items()}, **columns})


def gathered(rows: pd.DataFrame, fields: Mapping[str, str]) -> dict[str, np.ndarray]:
    """The records of several rows as one array for each field."""
    return {name: np.concatenate([np.zeros(0, kind), *(from_planes(v, kind) for v in rows[name])])
            for name, kind in fields.items()}


def pair_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of names; equal pairs get equal names in every task."""
    x = a * _ODD
    x += b
    x ^= x >> _U(32)
    x *= _MIX
    x ^= x >> _U(29)
    return x


def names_of_length(one: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Names of all substrings of the given lengths, from names of single elements, along the last axis.

    Prefix doubling: the name of 2n elements is made from two names of n at offset n, and that of any other length
    from two that overlap.
    """
    doubled, size = {1: one}, 1
    while 2 * size <= max(lengths):
        half = doubled[size]
        doubled[2 * size] = pair_names(half[..., :half.shape[-1] - size], half[..., size:])
        size *= 2
    out = []
    for n in lengths:
        size = 1 << n.bit_length() - 1
        half = doubled[size]
        out.append(half if n == size else pair_names(half[..., :half.shape[-1] - (n - size)], half[..., n - size:]))
    return out


def sliding_places(names: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` names, the place of its smallest one, the leftmost among equals.

    Place and name share 64 bits, so up to 2**20 names are taken at a time.
    """
    low = _U((1 << 20) - 1)
    best, size = names & ~low | np.arange(len(names), dtype=np.uint64), 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if width > size:
        best = np.minimum(best[:size - width], best[width - size:])
    return (best & low).astype(np.int64)


def stretches(texts: Iterator[tuple], most: int, overlap: int) -> Iterator[list[tuple]]:
    """Group (key, elements) pairs into lists of up to ``most`` elements as (key, offset, elements).

    Longer ones are cut into parts that overlap, so that each window of ``overlap`` + 1 elements lies in one part.
    """
    held, size = [], 0
    for key, elements in texts:
        for start in range(0, max(1, len(elements) - overlap), most - overlap):
            part = elements[start:start + most]
            if held and size + len(part) > most:
                yield held
                held, size = [], 0
            held.append((key, start, part))
            size += len(part)
    if held:
        yield held
