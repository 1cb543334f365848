"""Joins texts whose sets of word shingles have a high Jaccard similarity.

The join is exact and size-aware. Equal sets become one. Of the other shingles, only those that
several sets have matter, and a set can only have a partner if it has enough of them. What is left
falls into groups connected by rare shingles. Within a group, small sets meet through two-element
subsets of their rarest shingles, and large sets scan the inverted lists of all their shingles; the
boundary between small and large is where the estimated cost is lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.hashing import mix, pieces, shingle_sets, split_words
from cohortlens.llm.sharing import bucket_count, repeated_keys
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

#: Shingles of the sets that one task compares; larger groups are compared in pairs of blocks.
BLOCK_SHINGLES = 1_000_000
#: Relative costs: one candidate pair to check, one entry of an inverted list, one subset.
PAIR_COST, ENTRY_COST, SUBSET_COST, SCAN_COST = 10.0, 0.002, 0.1, 30.0


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """An id for each set, equal for equal sets."""
    sums = [int(mix(s).sum(dtype=np.uint64)) ^ len(s) for s in sets]
    return mix(np.array(sums, np.uint64)).view(np.int64)


def _least(size, percent: int):
    """Fewest shingles that a set of this size shares with any partner."""
    return -(-percent * size // 100)


def _scan(tokens: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set; the tokens of a set are ascending from the rarest on.

    Tokens that only one set has are left out but count in ``sizes``.
    """
    n = len(tokens)
    length = np.fromiter(map(len, tokens), np.int64, n)
    flat, owner = np.concatenate(tokens), np.repeat(np.arange(n), length)
    begin = np.concatenate([[0], np.cumsum(length)])
    order = np.argsort(flat, kind="stable")
    posting, ends = owner[order], np.concatenate([[0], np.cumsum(np.bincount(flat))])
    held = np.diff(ends)
    label = np.arange(n)

    def link(x: int, partners: np.ndarray) -> None:
        for old in np.unique(label[partners]).tolist():
            if old != label[x]:
                low, high = sorted((old, int(label[x])))
                label[label == high] = low

    # the first two shared tokens of any linked pair are among so many of each set's rarest
    prefix = np.minimum(length, length - _least(sizes, percent) + 2)
    rank = np.arange(len(flat)) - np.repeat(begin[:-1], length)
    in_prefix = rank < np.repeat(prefix, length)
    meets = np.bincount(flat[in_prefix], minlength=len(held))
    pairs = np.bincount(owner[in_prefix], weights=meets[flat[in_prefix]] - 1, minlength=n)
    by_subset = SUBSET_COST * prefix * (prefix - 1) / 2 + PAIR_COST * pairs / 2
    by_scan = SCAN_COST + ENTRY_COST * np.bincount(owner, weights=held[flat], minlength=n)
    by_size = np.argsort(sizes, kind="stable")
    cost = np.concatenate([[0], np.cumsum(by_subset[by_size])]) + np.concatenate([[by_scan.sum()], by_scan.sum() - np.cumsum(by_scan[by_size])])
    small, large = by_size[: int(cost.argmin())], by_size[int(cost.argmin()) :]

    for x in large.tolist():
        lists = [posting[ends[t] : ends[t + 1]] for t in tokens[x].tolist()]
        common = np.bincount(np.concatenate(lists), minlength=n)
        link(x, np.flatnonzero(100 * common >= percent * (sizes[x] + sizes - common)))
    meeting: dict[tuple[int, int], list[int]] = {}
    for x in small.tolist():
        rare = tokens[x][: prefix[x]].tolist()
        candidates = set()
        for i, a in enumerate(rare):
            for b in rare[i + 1 :]:
                others = meeting.setdefault((a, b), [])
                candidates.update(others)
                others.append(x)
        for y in candidates:
            if label[x] != label[y]:
                common = len(np.intersect1d(tokens[x], tokens[y], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    link(x, np.array([y]))
    return label


def shingle_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_key, group_key)`` for each row of ``documents (doc_id, text)``.

    Texts are lower-cased (A-Z) and cut at white space; a text with fewer than ``width`` words is one
    shingle. Two rows link when their shared shingles are at least ``percent`` per cent of the shingles
    that either has. ``component_id`` is the smallest ``doc_id`` that links reach. A null or blank text
    has no shingles and links with nothing, so it keeps its own id. Repeated rows each give a row; a
    null ``doc_id`` is allowed and counts only where a component has no other. Other columns are ignored. ``text_key`` is a hash
    of the text and ``group_key`` the component's own key; they tell rows with the same id apart.
    """
    require_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    texts = rows.withColumn("text_key", F.xxhash64("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch):
                sets = shingle_sets(split_words(data, offsets), width)
                columns = [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(_set_ids(sets)), part.column("text_key")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "text_key"])

    def keys(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, data, offsets in pieces(batch):
            sets = shingle_sets(split_words(data, offsets), width)
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            yield _set_ids(sets), size, np.concatenate(sets), size

    def compare(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("owner").to_numpy(), table.column("place").to_numpy().astype(np.int64)
        lists = table.column("tokens").combine_chunks()
        every, length = lists.flatten(), np.diff(lists.offsets.to_numpy())
        rare, key = every.field("holders").to_numpy(), every.field("key").to_numpy()
        order = np.lexsort((key, rare))
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        label = _scan(np.split(number, np.cumsum(length)[:-1]), sizes, percent)
        low = pd.Series(ids).groupby(label).transform("min").to_numpy()
        linked = low != ids
        return pa.table({"a": ids[linked], "b": low[linked]})

    sets = texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, text_key long").checkpoint()
    shared = repeated_keys(rows, keys, bucket_count(rows), place_per_owner=True)
    tokens = F.sort_array(F.collect_set(F.struct("holders", "key"))).alias("tokens")
    able = shared.groupBy("owner", "place").agg(tokens).where(F.size("tokens") * 100 >= F.col("place") * percent).checkpoint()

    spare = F.size("tokens") - F.ceil(F.col("place") * percent / 100).cast("int") + 1
    rare = able.select("owner", F.explode(F.slice("tokens", 1, spare)).alias("token")).select("owner", "token.key")
    hubs = rare.groupBy("key").agg(F.min("owner").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = components(rare.join(hubs, "key").select(F.col("owner").alias("a"), F.col("hub").alias("b")))
    members = able.join(groups, able.owner == groups.node).drop("node")
    weights = members.groupBy("root").agg(F.ceil(F.sum(F.size("tokens")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(weights, "root").withColumn("mine", F.pmod(F.xxhash64("owner"), "blocks").cast("int"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("mine"))))
    paired = placed.withColumn("other", other).withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")})
    links = paired.select("root", "i", "j", "owner", "place", "tokens").groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")

    linked = components(links)
    ided = sets.join(linked, sets.set_id == linked.node, "left")
    ided = ided.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    first = ided.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return ided.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"), "text_key", F.coalesce("root", "text_key").alias("group_key"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each component, the row with the smallest ``doc_id`` stays.

    Rows without words have no component and stay, but exact repeats of a row (same id and text) go.
    """
    found = shingle_components(documents)
    keep = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = keep.groupBy("doc_id", "group_key").agg(F.min("text_key").alias("text_key"))
    keep = keep.select(F.xxhash64("doc_id", "text_key").alias("row_key"))
    keyed = documents.withColumn("row_key", F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(keep, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*documents.columns)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_components(read_table(spark, base_dir, "documents"))
