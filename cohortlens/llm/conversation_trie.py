"""Merges conversations into a trie of shared beginnings, to see where their tokens can be shared.

The trie is built from its leaves by peeling turns off. Equal conversations become one sequence with a
count, and the sequences are dealt to tasks in sorted order, so that those with the same beginning are
neighbours. A task starts at its greatest depth: it merges the sequences that end there with the nodes that
survived from below, completes each node, strips its last turn and goes on one level higher. All
figures of a node are summed on the way, so each is found and finished in the same pass. Only nodes on the
first and the last path of a task can have members elsewhere. They are handed on as two paths with partial
sums, and peeled again until one task holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import require_checkpoint_dir

#: Turns that a task peels, at about 200 bytes each, and bytes of ids that are hashed at once.
TASK_TURNS, CHUNK_BYTES = 200_000, 8192
#: A turn in a path: a hash of role and text, and the text's length in code points.
HASH_BYTES, TURN_BYTES = 16, 20
_SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved"]
_PARTIAL = "array<struct<depth:long,conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved:long>>"
_NODE = [("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), *((name, pa.int64()) for name in _SUMS)]
_PEELED = f"key binary, parent binary, depth long, {', '.join(f'{name} long' for name in _SUMS)}, path binary, partial {_PARTIAL}"
_PARTIAL_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ["depth", *_SUMS]]))


def _turn_key() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.length(text)), 2 * (TURN_BYTES - HASH_BYTES), "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: the turns of each conversation in order, ``TURN_BYTES`` bytes each."""
    order = F.sort_array(F.collect_list(F.struct("turn", _turn_key().alias("key"))))
    paths = turns.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(order, lambda t: t["key"]), "")).alias("path"))
    if conversations is not None:
        empty = conversations.select("conv_id").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(empty.withColumn("path", F.unhex(F.lit(""))))
    return paths


def _node_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of the path, from the empty one to the whole."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def peel(paths: list[bytes], partials: list[list[dict]], last: bool) -> tuple[list[tuple], list[tuple[bytes, list[dict]]]]:
    """Complete nodes, and the paths with sums that other tasks may add to; none of these if this is the ``last`` task."""
    keys = [_node_keys(p) for p in paths]
    levels: list[dict[bytes, list]] = [{} for _ in range(max(map(len, keys)))]

    def merge(depth: int, row: int, conv: int, convs: int, children: int, leaves: int, saved: int) -> None:
        node = levels[depth].setdefault(keys[row][depth], [row, conv, 0, 0, 0, 0])
        node[1] = min(node[1], conv)
        for place, value in enumerate((convs, children, leaves, saved), 2):
            node[place] += value

    for row, partial in enumerate(partials):
        for p in partial:
            merge(p["depth"], row, *(p[name] for name in _SUMS))
    edges = [] if last else sorted({paths.index(min(paths)), paths.index(max(paths))})
    shared = {key: row for row in edges for key in keys[row]}
    done, left = [], {row: [] for row in edges}
    for depth in range(len(levels) - 1, -1, -1):
        for key, (row, conv, convs, children, leaves, saved) in levels[depth].items():
            if key in shared:
                left[shared[key]].append(dict(zip(["depth", *_SUMS], (depth, conv, convs, children, leaves, saved), strict=True)))
                continue
            leaves = leaves if children else 1
            if depth:
                end = depth * TURN_BYTES
                saved += (convs - 1) * int.from_bytes(paths[row][end - TURN_BYTES + HASH_BYTES : end], "big")
                merge(depth - 1, row, conv, convs, 1, leaves, saved)
            done.append((key, keys[row][depth - 1] if depth else None, depth, conv, convs, children, leaves, saved))
        levels[depth].clear()
    return done, [(paths[row], partial) for row, partial in left.items() if partial]


def _peel_tasks(last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, partials = [], []
        for batch in batches:
            paths += batch.column("path").to_pylist()
            partials += batch.column("partial").to_pylist()
        if not paths:
            return
        done, left = peel(paths, partials, last)
        for at in range(0, len(done), 10_000):
            columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*done[at : at + 10_000], strict=True), _NODE, strict=True)]
            n = len(columns[0])
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.binary()), pa.nulls(n, _PARTIAL_ARROW)], [*(name for name, _ in _NODE), "path", "partial"])
        rest = [pa.array([row[i] for row in left], kind) for i, kind in enumerate((pa.binary(), _PARTIAL_ARROW))]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(left), kind) for _, kind in _NODE), *rest], [*(name for name, _ in _NODE), "path", "partial"])

    return run


def _nodes(paths: DataFrame) -> DataFrame:
    """All nodes with their sums; ``key`` and ``parent`` are hashes of the path."""
    ended = F.struct((F.length("path") / TURN_BYTES).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.lit(0).cast("long").alias(name) for name in _SUMS[2:]))
    todo = paths.groupBy("path").agg(F.array(ended).cast(_PARTIAL).alias("partial")).checkpoint()
    tasks, found = paths.sparkSession.sparkContext.defaultParallelism, []
    turns = todo.agg(F.sum(F.length("path") / TURN_BYTES + 1)).first()[0] or 0
    while True:
        # the first round is spread over all cores; the last takes what fits in a task
        last = bool(found) and turns <= TASK_TURNS
        dealt = todo.coalesce(1) if last else todo.repartitionByRange(max(tasks, int(turns // TASK_TURNS) + 1), "path")
        peeled = dealt.mapInArrow(_peel_tasks(last), _PEELED).checkpoint()
        found.append(peeled.where("key is not null").drop("path", "partial"))
        if last:
            break
        todo, tasks = peeled.where("key is null").select("path", "partial"), 1
        turns = todo.agg(F.sum(F.length("path") / TURN_BYTES + 1)).first()[0] or 0
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def _end_hashes(paths: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` for each sequence: the hash of its conversations' ids, ascending and joined by commas.

    The ids of a sequence that very many conversations share are joined in pieces by all tasks; only the
    hash itself has to read the pieces one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, now, ids, size = [], None, [], 0
            for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if ids and (key != now or size > CHUNK_BYTES):
                    rows.append((now, ids[0], ",".join(map(str, ids))))
                    ids, size = [], 0
                now = key
                ids.append(conv)
                size += len(str(conv)) + 1
            if ids:
                rows.append((now, ids[0], ",".join(map(str, ids))))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.string()))], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key != now:
                    if sha:
                        rows.append((now, sha.hexdigest()))
                    now, sha = key, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["key", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([sha.hexdigest()])], ["key", "ends_sha256"])

    keyed = paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id")
    joined = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(join, "key binary, first long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest of its members, the conversations that begin so), ``depth`` in turns,
    ``parent_conv_id`` (null for the root, which has no turns), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (code points of turns at or below it that
    members beyond the first share) and ``ends_sha256`` (of the ids of the members that end there).

    ``conversations (conv_id)`` may name further conversations, which have no turns. Null roles and texts
    are empty. Turns are ordered by ``turn``, null first; equal ones by a hash of role and text. Repeated rows
    are repeated turns. No conversations give no rows. A conversation's turns have to fit in a task's memory
    as hashes, 20 bytes each; any number of conversations may share a beginning.
    """
    require_checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = _nodes(paths)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256(b"").hexdigest()
    rows = nodes.join(parents, "parent", "left").join(_end_hashes(paths), "key", "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
