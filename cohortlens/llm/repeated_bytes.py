"""Removes long byte strings that occur more than once in the corpus.

A text is cut at anchors: in every 200 bytes, the 100-byte string with the smallest hash. Equal strings
have equal anchors. Of each anchor, tasks exchange two hashes: one of the anchor, one of the stretch that
all strings with this anchor lie in. A stretch that repeats goes as a whole. Only where an anchor repeats
in different stretches, at the edges of a passage, are single 200-byte strings compared. Together this
gives exactly the bytes that repeated strings cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.hashing import mix, pieces
from cohortlens.llm.sharing import run_starts
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of an anchor within it.
LENGTH, ANCHOR = 200, 100
_BYTES = mix(np.arange(256, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once, and keys that a task gathers before it sends them; both bound its memory.
PIECE_BYTES, LOAD_KEYS = 1 << 18, 250_000
#: Bytes of text whose keys one task compares at a time; this bounds its memory, however the input is split.
BUCKET_BYTES = 1 << 23
#: Stretches around one anchor in a task's load; beyond it they are all compared string by string.
CROWD = 64
_TEST, _FOUND, _NEAR = 0, 1, 2
_SENT = "bucket int, kind int, groups binary, hashes binary, owners binary, holders binary, places binary"
_MARKS = "owner long, near boolean, place int"

#: Gives, for one Arrow batch, tuples of arrays with an entry for each key: its group, its hash, the id of the text, the place.
Keys = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


class Strings:
    """Hashes of the fixed-length byte strings of some rows, by where each starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        self.count = max(0, n - LENGTH + 1)
        up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, _BACK, np.uint64)
        up[0] = down[0] = 1
        up, self._down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        self._sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up[:n], dtype=np.uint64))
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.inside = np.arange(self.count) + LENGTH <= offsets[1:][self.row[: self.count]]
        self.place = np.arange(n) - offsets[self.row]

    def hashes(self, length: int | np.ndarray, begin: np.ndarray) -> np.ndarray:
        return mix((self._sums[begin + length] - self._sums[begin]) * self._down[begin])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each string's anchor, and the positions of all anchors."""
        if not self.count:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        every = self.hashes(ANCHOR, np.arange(len(self.row) - ANCHOR + 1))
        least = _slide(every, LENGTH - ANCHOR + 1, np.minimum)
        least[~self.inside] = 0
        padding = np.zeros(LENGTH - ANCHOR, np.uint64)
        most = _slide(np.concatenate([padding, least, padding]), LENGTH - ANCHOR + 1, np.maximum)
        return least, np.flatnonzero(most == every)


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` consecutive values, from the best of 1, 2, 4 and so on."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:n], values[width - size : width - size + n])


def _spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the byte runs that strings starting at these places cover."""
    places = np.sort(places)
    new = np.append(True, places[1:] > places[:-1] + LENGTH) if len(places) else np.zeros(0, bool)
    return places[new], places[np.append(new[1:], True)] + LENGTH if len(places) else places


def _stretch_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Each anchor, with the stretch of up to 300 bytes around it."""
    for part, data, offsets in pieces(batch, size=PIECE_BYTES):
        strings = Strings(data, offsets)
        at = strings.anchors()[1]
        begin = np.maximum(at - (LENGTH - ANCHOR), offsets[strings.row[at]])
        end = np.minimum(at + LENGTH, offsets[strings.row[at] + 1])
        stretch = mix(strings.hashes(end - begin, begin) + ((at - begin) * LENGTH * 2 + end - at).astype(np.uint64))
        # anchors have small hashes; mixed again, they spread over all buckets
        yield mix(strings.hashes(ANCHOR, at)), stretch, part.column("owner").to_numpy()[strings.row[at]], strings.place[at]


def _string_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The strings that have one of the row's listed anchors."""
    batch = batch.filter(pa.array(run_starts(batch.column("owner").to_numpy())))
    for part, data, offsets in pieces(batch, size=PIECE_BYTES):
        strings = Strings(data, offsets)
        least, _ = strings.anchors()
        chosen = np.zeros(strings.count, bool)
        anchors = part.column("anchors")
        anchors = anchors.flatten().to_numpy() + np.repeat(offsets[:-1], anchors.value_lengths().to_numpy())
        for at in np.array_split(anchors, 1 + len(anchors) // 10_000):
            begin = at[:, None] - np.arange(LENGTH - ANCHOR + 1)
            fits = (begin >= offsets[strings.row[at]][:, None]) & (begin < strings.count)
            fits[fits] = (least[begin[fits]] == np.broadcast_to(strings.hashes(ANCHOR, at)[:, None], fits.shape)[fits]) & strings.inside[begin[fits]]
            chosen[begin[fits]] = True
        at = np.flatnonzero(chosen)
        found = strings.hashes(LENGTH, at)
        yield found, found, part.column("owner").to_numpy()[strings.row[at]], strings.place[at]


def _send(group: np.ndarray, key: np.ndarray, owner: np.ndarray, place: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Settle what one task's load can tell, and send one entry for each different key to the key's bucket."""

    def row(bucket: int, kind: int, which: np.ndarray) -> tuple:
        used, holder = np.unique(owner[which], return_inverse=True)
        groups = b"" if group is key else (group[which] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()
        columns = (groups, key[which].tobytes()) if kind == _TEST else (b"", b"")
        return bucket, kind, *columns, used.tobytes(), holder.astype(np.int32).tobytes(), place[which].tobytes()

    same = group is key
    order = np.lexsort((place, owner, key) if same else (place, owner, key, group))
    key, owner, place = key[order], owner[order], place[order].astype(np.int32)
    group = key if same else group[order]
    new = np.flatnonzero(run_starts(key, owner, place))
    key, owner, place = key[new], owner[new], place[new]
    group = key if same else group[new]
    first = np.flatnonzero(run_starts(group, key))
    many = np.diff(np.append(first, len(key))) > 1
    found = np.flatnonzero(np.repeat(many, np.diff(np.append(first, len(key)))))
    begin = np.flatnonzero(run_starts(group[first]))
    keys = np.diff(np.append(begin, len(first)))
    rank, crowded = np.arange(len(first)) - np.repeat(begin, keys), np.repeat(keys > CROWD, keys)
    anywhere = int(owner[0]) % buckets
    for kind, which in ((_FOUND, found), (_NEAR, first[crowded])):
        if len(which):
            yield row(anywhere, kind, which)
    place[first[many]] = ~place[first[many]]
    sent = first[~crowded | (rank < 2)]
    bucket = ((group[sent] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
        yield row(b, _TEST, sent[edges[b] : edges[b + 1]])


def _settle(table: pa.Table) -> pa.Table:
    """Compare the entries of one bucket; a place below zero says that its task found the key twice."""
    parts, marks = ([], [], [], []), {_FOUND: ([], []), _NEAR: ([], [])}
    for row in table.select(["kind", "groups", "hashes", "owners", "holders", "places"]).to_pylist():
        owner = np.frombuffer(row["owners"], np.int64)[np.frombuffer(row["holders"], np.int32)]
        place = np.frombuffer(row["places"], np.int32)
        if row["kind"] == _TEST:
            key = np.frombuffer(row["hashes"], np.uint64)
            group = np.frombuffer(row["groups"], np.uint32).astype(np.uint64) if row["groups"] else key
            entries = group, key, owner, place
            for have, more in zip(parts, entries, strict=True):
                have.append(more)
        else:
            marks[row["kind"]][0].append(owner)
            marks[row["kind"]][1].append(np.where(place < 0, ~place, place))
    if parts[0]:
        group, key, owner, place = (np.concatenate(x) for x in parts)
        twice, place = place < 0, np.where(place < 0, ~place, place)
        order = np.lexsort((place, owner, key, group))
        group, key, owner, place, twice = group[order], key[order], owner[order], place[order], twice[order]
        start = run_starts(group, key)
        run = np.cumsum(start) - 1
        found = (np.bincount(run, run_starts(group, key, owner, place)) > 1) | (np.bincount(run, twice) > 0)
        first = np.flatnonzero(start)
        begin = np.flatnonzero(run_starts(group[first]))
        keys = np.diff(np.append(begin, len(first)))
        for kind, which in ((_FOUND, found[run]), (_NEAR, first[np.repeat(keys > 1, keys)])):
            marks[kind][0].append(owner[which])
            marks[kind][1].append(place[which])
    owner, place = (np.concatenate([x for kind in marks for x in marks[kind][k]]) for k in (0, 1))
    near = np.repeat([False, True], [sum(map(len, marks[kind][0])) for kind in marks])
    return pa.table({"owner": pa.array(owner), "near": pa.array(near), "place": pa.array(place.astype(np.int32))})


def bucket_count(rows: DataFrame) -> int:
    """Buckets for the keys of all texts; so few that those of one load still go in groups."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(LOAD_KEYS // 4, max(8, -(-size // BUCKET_BYTES)))


def _compare(rows: DataFrame, keys: Keys, buckets: int) -> DataFrame:
    """``(owner, near, place)``: where keys occur that repeat, and (``near``) where one of several keys of a group does.

    Rows with the same owner are the same text and count once. A key or
    group that very many rows share is settled within each task's load, so that no bucket receives all of them.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for found in keys(batch):
                if len(found[0]):
                    held.append(found)
                if sum(len(x[0]) for x in held) > LOAD_KEYS:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        group, key, owner, place = (np.concatenate(x) for x in zip(*held, strict=True))
        rows = list(_send(key if held[0][0] is held[0][1] else group, key, owner, place, buckets))
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
        names = [column.split()[0] for column in _SENT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return rows.mapInArrow(deal, _SENT).groupBy("bucket").applyInArrow(_settle, _MARKS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked bytes of each text, or the whole text where it has copies."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        for part, _, _ in pieces(batch, size=PIECE_BYTES):
            found = []
            for text, copies, anchors, starts in zip(*(part.column(c) for c in ("text", "copies", "anchors", "starts")), strict=True):
                text, copies = text.as_py(), copies.as_py()
                data = text.encode()
                n = len(data)
                if (copies or 0) > 1 and n >= LENGTH:
                    found.append((n, n, 1, b""))
                    continue
                at, starts = (x.values.to_numpy().astype(np.int64) if x.is_valid else np.zeros(0, np.int64) for x in (anchors, starts))
                edges = np.maximum(at - (LENGTH - ANCHOR), 0), np.minimum(at, n - LENGTH)
                begin, end = _spans(np.concatenate([*edges, starts]))
                last, kept = 0, []
                for a, b in zip(begin.tolist(), end.tolist(), strict=True):
                    kept.append(data[last:a])
                    last = b
                found.append((n, int((end - begin).sum()), len(begin), b"".join([*kept, data[last:]])))
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((*[pa.int64()] * 3, pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``documents (doc_id, text)``.

    ``kept`` holds the bytes that no repeated string covers; overlapping strings all count, and matches
    never cross rows. A text that another row repeats is removed whole if it has 200 bytes. Null is empty.
    The texts are shuffled once: both joins read the same exchange.
    """
    require_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("owner", F.xxhash64("text"))
    buckets = bucket_count(rows)

    stretches = _compare(rows.select("owner", "text"), _stretch_keys, buckets).checkpoint()
    unclear = stretches.where("near").groupBy("owner").agg(F.collect_list("place").alias("anchors"))
    strings = _compare(rows.join(unclear, "owner"), _string_keys, buckets)

    none = F.lit(None).cast("int")
    copied = rows.groupBy("owner").agg(F.count("*").alias("copies")).where("copies > 1")
    marks = stretches.where("not near").select("owner", F.lit(None).cast("long").alias("copies"), F.col("place").alias("anchors"), none.alias("starts"))
    marks = marks.unionByName(strings.where("not near").select("owner", F.col("place").alias("starts")), allowMissingColumns=True)
    marks = marks.unionByName(copied, allowMissingColumns=True).groupBy("owner")
    marks = marks.agg(F.max("copies").alias("copies"), F.collect_list("anchors").alias("anchors"), F.collect_list("starts").alias("starts"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(marks, "owner", "left").mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once repeated 200-byte strings are gone, as counts and a digest."""
    found = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
