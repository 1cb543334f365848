"""Which keys occur more than once in the whole corpus, and where.

Most keys of a text corpus (shingle hashes, seeds, anchors) occur once. Sending each as a row would
cost more than all other work, so tasks exchange sorted packed arrays: eight bytes a key, with the
key's low 48 bits above the 16-bit number of its owner in a table sent along. The bucket that a key
goes to adds further bits, so the number of distinct keys that can be told apart grows with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a task gathers before it sends them; bounds its memory to about 40 MB.
FLUSH_KEYS = 500_000
#: A key that so many owners of one task's load have counts as hot: it isn't counted any further.
HOT_OWNERS = 64
HOT = 2**31 - 1
_LOW = np.uint64((1 << 48) - 1)
_S16 = np.uint64(16)
_TEST, _PASSED, _TEST_HOT = 0, 1, 2
_PACKED = "bucket int, kind int, packed binary, owners binary, places binary"
_FOUND = pa.schema([("key", pa.int64()), ("owner", pa.int64()), ("place", pa.int32()), ("holders", pa.int32())])

#: Gives, for one Arrow batch, tuples of (owner ids, number of keys of each, keys, places); a place
#: for each key, or one for each owner.
Keys = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each entry that differs from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _send(held: tuple[list, ...], buckets: int, place_per_owner: bool) -> Iterator[pa.RecordBatch]:
    owner, count, key, place = (np.concatenate(x) for x in held)
    order = np.argsort(key)
    key, place = key[order], place.astype(np.int32) if place_per_owner else place[order].astype(np.int32)
    local = np.repeat(np.arange(len(owner)), count)[order]
    bucket = (((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    start = np.flatnonzero(run_starts(key))
    length = np.diff(np.append(start, len(key)))
    kind = np.zeros(len(key), np.int8)
    for a, n in zip(start[length > HOT_OWNERS].tolist(), length[length > HOT_OWNERS].tolist(), strict=True):
        kind[a : a + 2], kind[a + 2 : a + n] = _TEST_HOT, _PASSED
    out = []
    for which in (_TEST, _PASSED, _TEST_HOT):
        chosen = np.flatnonzero(kind == which)
        edges = np.searchsorted(bucket[chosen], np.arange(buckets + 1))
        for b in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
            part = chosen[edges[b] : edges[b + 1]]
            present = np.zeros(len(owner), bool)
            present[local[part]] = True
            used, index = np.flatnonzero(present), (np.cumsum(present) - 1)[local[part]]
            values = ((key[part] & _LOW) << _S16) | index.astype(np.uint64)
            places = place[used if place_per_owner else part]
            out.append((b, which, values.tobytes(), owner[used].astype(np.int64).tobytes(), places.tobytes() if places.any() else b""))
            if len(out) >= 64:
                yield _rows(out)
                out = []
    if out:
        yield _rows(out)


def _rows(out: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = ["bucket", "kind", "packed", "owners", "places"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _test(table: pa.Table, place_per_owner: bool) -> pa.Table:
    parts: tuple[list, ...] = ([], [], [], [])
    for kind, packed, owners, places in zip(*(table.column(c).to_pylist() for c in ("kind", "packed", "owners", "places")), strict=True):
        packed = np.frombuffer(packed, np.uint64)
        local = (packed & np.uint64(0xFFFF)).astype(np.int64)
        place = np.frombuffer(places, np.int32) if places else np.zeros(len(packed), np.int32)
        parts[0].append(packed >> _S16)
        parts[1].append(np.frombuffer(owners, np.int64)[local])
        parts[2].append(place[local] if place_per_owner and places else place)
        parts[3].append(np.full(len(packed), kind, np.int8))
    key, owner, place, kind = (np.concatenate(x) for x in parts)
    order = np.argsort(key)
    start = run_starts(key[order])
    alone = start & np.append(start[1:], True) & (kind[order] == _TEST)
    order = order[~alone]
    order = order[np.lexsort((place[order], owner[order], key[order]))]
    key, owner, place, kind = key[order], owner[order], place[order], kind[order]
    first = run_starts(key, owner, place)
    hot = np.bincount(np.cumsum(first) - 1, weights=kind != _TEST) if len(first) else np.zeros(0)
    key, owner, place, kind = key[first], owner[first], place[first], np.where(hot > 0, _TEST_HOT, _TEST)
    start = run_starts(key)
    run = np.cumsum(start) - 1
    holders = np.bincount(run, minlength=1) if len(run) else np.zeros(0, np.int64)
    if len(run):
        holders[run[kind != _TEST]] = HOT
    holders = holders[run]
    keep = holders >= 2
    top = np.uint64(table.column("bucket")[0].as_py() % (1 << 15)) << np.uint64(48)
    found = (key | top).astype(np.int64), owner, place, holders.astype(np.int32)
    return pa.table([pa.array(x[keep]) for x in found], schema=_FOUND)


def _dealer(keys: Keys, buckets: int, place_per_owner: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        seen: set[int] = set()
        owners = total = 0
        for batch in batches:
            for owner, count, key, place in keys(batch):
                new = np.zeros(len(owner), bool)
                for i, x in enumerate(owner.tolist()):
                    new[i] = x not in seen
                    seen.add(x)
                every = np.repeat(new, count)
                owner, count, key, place = owner[new], count[new], key[every], place[new if place_per_owner else every]
                if total and (owners + len(owner) > 65_000 or total + len(key) > FLUSH_KEYS):
                    yield from _send(held, buckets, place_per_owner)
                    held, owners, total = ([], [], [], []), 0, 0
                    seen = set(owner.tolist())
                for have, more in zip(held, (owner, count, key, place), strict=True):
                    have.append(more)
                owners, total = owners + len(owner), total + len(key)
        if total:
            yield from _send(held, buckets, place_per_owner)

    return deal


def repeated_keys(rows: DataFrame, keys: Keys, buckets: int, place_per_owner: bool = False) -> DataFrame:
    """All occurrences ``(key, owner, place, holders)`` of keys that occur at least twice.

    ``holders`` is the number of occurrences, or ``HOT`` for very common keys. An owner is an id for the
    content of a row: equal rows have the same owner and count once. With ``place_per_owner`` all keys of
    an owner have one place (any number that goes with it), which is then sent once.
    Of a key that many rows of a task share, two occurrences prove that it repeats; the others are
    sent to any bucket with free room, so that no task has to take all rows with one key.
    """


    def test(table: pa.Table) -> pa.Table:
        return _test(table, place_per_owner)

    dealt = rows.mapInArrow(_dealer(keys, buckets, place_per_owner), _PACKED)
    return dealt.groupBy("bucket").applyInArrow(test, "key long, owner long, place int, holders int")


def bucket_count(rows: DataFrame) -> int:
    """Buckets for a table's keys: a few for each input partition, so that one bucket fits a task."""
    return min(30_000, max(8, 4 * rows.rdd.getNumPartitions()))
