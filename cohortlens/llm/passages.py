"""Finds passages that repeat within or across documents, also with small changes, by chaining shared seeds.

Seeds are five-word shingles, chosen by their hashes so that equal text has equal seeds. A seed with few
holders is joined to all of them. A common one is joined to its first holder, and so is each stretch of
common seeds that is as long as a passage, so that a passage meets a text that has all of it. Where that
finds no passage, all texts with the same two common seeds, some words apart, are joined with each other. The matches
between two texts are merged into runs, and runs in the same order are chained at a cost for the gaps
between them. The words of each chain are then aligned, also beyond its ends: a passage counts if it is
long enough and most of its words match.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.hashing import mix, pieces, split_words, windows
from cohortlens.llm.sharing import bucket_count, repeated_keys
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

#: Words in a seed, and shingles of which at least one is a seed: equal text of 8 words shares a seed.
SEED_WORDS, SEED_WINDOW = 5, 4
#: Words of a passage, at least.
LEAST_WORDS = 45
#: A seed with up to so many holders is joined to all of them at once.
FEW_HOLDERS = 8
#: Words between two common seeds that are looked up together, at least: a shorter line alone does not make its texts meet.
APART = 16
#: So many seeds are sent to all tasks rather than joined by a shuffle.
BROADCAST_KEYS = 500_000
#: Words around a chain that are compared, too, and how far an extension may shift and its score may fall.
MARGIN, SHIFT, DROP = 128, 4, 10
#: Share of a passage's words that match, what a word in a gap costs, and the longest gap within a run.
LEAST_IDENTITY, GAP_COST, RUN_GAP = 0.8, 0.5, 8
_PASSAGE = [("start", pa.int32()), ("end", pa.int32()), ("source_start", pa.int32()), ("source_end", pa.int32()), ("identity", pa.float64())]


def seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the seeds among all words, and the row of each; a row's positions follow from ``first``."""
    every = windows(hashes, SEED_WORDS)
    n = len(every) - SEED_WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.stack([every[i : i + n] for i in range(SEED_WINDOW)])
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.arange(n) + SEED_WINDOW + SEED_WORDS - 2 < first[row + 1]
    at = (np.arange(n) + near.argmin(0))[inside]
    new = np.append(True, at[1:] != at[:-1]) if len(at) else np.zeros(0, bool)
    return at[new], row[inside][new]


def _runs(places: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """``(start, end, source start, source end, words in seeds)`` of seeds on one diagonal with small gaps between them."""
    order = np.lexsort((places, places - sources))
    places, sources = places[order], sources[order]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] - sources[1:] != places[:-1] - sources[:-1]) | (places[1:] - places[:-1] > RUN_GAP)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(places)) - 1
    step = np.minimum(np.diff(places, append=places[-1:] + SEED_WORDS), SEED_WORDS)
    step[last] = SEED_WORDS
    return np.stack([places[first], places[last] + SEED_WORDS, sources[first], sources[last] + SEED_WORDS, np.add.reduceat(step, first)], 1)


def chain(runs: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """Where passages may be, ``(start, end, source start, source end, sure)``: the best chains of runs with two seeds or more.

    A chain is ``sure`` if the words of its seeds alone make it a passage.

    A chain with wide gaps is given whole and in parts, as a part may match well where the whole does not.
    The best predecessor of a run ends before it in both texts. As the cost of a gap is linear, it splits
    into a part of each run, and a Fenwick tree over the source's positions keeps the best sum so far.
    """
    rows = sorted(runs.tolist(), key=lambda r: r[0])
    ends = sorted(r[3] for r in rows)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rows) + 1)
    by_end = sorted(range(len(rows)), key=lambda i: rows[i][1])
    score, before, done = [0.0] * len(rows), [-1] * len(rows), 0
    for i, (start, end, source, source_end, _) in enumerate(rows):
        while done < len(rows) and rows[by_end[done]][1] <= start + SEED_WORDS and by_end[done] < i:
            j = by_end[done]
            value, at = (score[j] + GAP_COST * (rows[j][1] + rows[j][3]) / 2, j), bisect_left(ends, rows[j][3]) + 1
            while at <= len(rows):
                tree[at] = max(tree[at], value)
                at += at & -at
            done += 1
        best, at = (0.0, -1), bisect_right(ends, source + SEED_WORDS)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        joined = best[0] - GAP_COST * (start + source) / 2
        score[i], before[i] = end - start + max(0.0, joined if best[1] >= 0 else 0.0), best[1] if best[1] >= 0 and joined > 0 else -1
    used: set[int] = set()
    for i in sorted(range(len(rows)), key=score.__getitem__, reverse=True):
        members, j = [], i
        while j >= 0 and j not in used:
            members.append(rows[j])
            used.add(j)
            j = before[j]
        if members:
            members.reverse()
            parts = [[members[0]]]
            for last, run in zip(members, members[1:]):
                if max(run[0] - last[1], run[2] - last[3]) > RUN_GAP:
                    parts.append([])
                parts[-1].append(run)
            for part in [members, *(parts if len(parts) > 1 else [])]:
                (start, _, source, _, _), (_, end, _, source_end, _) = part[0], part[-1]
                if end - start > SEED_WORDS:
                    same = sum(run[4] for run in part) - SEED_WORDS * (len(part) - 1)  # runs may overlap by a seed
                    yield start, end, source, source_end, end - start >= LEAST_WORDS and same >= LEAST_IDENTITY * max(end - start, source_end - source)


def _places(words: list[int]) -> dict[int, int]:
    """The places of each word, as bits."""
    found: dict[int, int] = {}
    for i, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << i
    return found


def matching_words(a: np.ndarray, b: np.ndarray) -> int:
    """The most words that match in order, with one bit for each word of ``b``."""
    same = 0
    for _ in range(2):  # equal words at the start, then at the end
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        equal = int(other[0]) if len(other) else n
        a, b, same = a[equal:][::-1], b[equal:][::-1], same + equal
    if not len(a) or not len(b):
        return same
    places, every = _places(b.tolist()), (1 << len(b)) - 1
    free = every
    for word in a.tolist():
        hit = free & places.get(word, 0)
        free = ((free + hit) | (free - hit)) & every
    return same + len(b) - free.bit_count()


def extend(a: np.ndarray, b: np.ndarray, at: np.ndarray, left: np.ndarray, way: int) -> np.ndarray:
    """How many words of both texts to add at an end of each chain, so that matches most exceed other words.

    ``at`` has the first word to compare in ``a`` and in ``b`` for each chain, ``left`` how many there are in direction
    ``way``. All chains advance together, one word of ``a`` at a time, and drop out when their score has fallen.
    """
    found, rows = np.zeros((len(at), 2), np.int64), np.flatnonzero(left.min(1) > 0)
    best, steps, never = np.zeros(len(at), np.int64), np.arange(-SHIFT, SHIFT + 1), -(10**6)
    same = np.broadcast_to(np.where(steps < 0, never, 0), (len(rows), len(steps)))
    i = 0
    while len(rows):
        i += 1
        j = i + steps
        inside = (j > 0) & (j <= left[rows, 1][:, None])
        other = b[np.where(inside, at[rows, 1][:, None] + way * (j - 1), 0)]
        equal = inside & (other == a[at[rows, 0] + way * (i - 1)][:, None])
        skipped = np.concatenate([same[:, 1:], np.full((len(rows), 1), never)], 1)
        same = np.maximum.accumulate(np.where(inside | (j == 0), np.maximum(skipped, same + equal), never), 1)
        score = np.where(inside, 2 * same - np.maximum(i, j), never)
        place = score.argmax(1)
        here = score[np.arange(len(rows)), place]
        better = here > best[rows]
        best[rows[better]] = here[better]
        found[rows[better]] = np.stack([np.full(better.sum(), i), j[place[better]]], 1)
        going = (here >= best[rows] - DROP) & (left[rows, 0] > i)
        rows, same = rows[going], same[going]
    return found


def align(a: np.ndarray, b: np.ndarray, start: int, end: int, source: int, source_end: int, before: tuple[int, int], after: tuple[int, int]) -> tuple[int, int, int, int, float] | None:
    """The passage around a chain, with its identity, if it is long enough and enough of its words match.

    ``before`` and ``after`` are the words to add at its ends; without them it may match where it doesn't with them.
    """
    none = (0, 0)
    for left, right in dict.fromkeys([(before, after), (before, none), (none, after), (none, none)]):
        w, x, y, z = start - left[0], end + right[0], source - left[1], source_end + right[1]
        if x - w >= LEAST_WORDS:
            identity = matching_words(a[w:x], b[y:z]) / max(x - w, z - y)
            if identity >= LEAST_IDENTITY:
                return w, x, y, z, identity
    return None


def _links(shared: DataFrame) -> DataFrame:
    """``(owner, place, source, source_place)``: seeds of a text and the same seeds elsewhere."""
    few = shared.where(F.col("holders") <= FEW_HOLDERS).select("key", "owner", "place")
    others = few.select("key", F.col("owner").alias("source"), F.col("place").alias("source_place"))
    near = few.join(others, "key").where("source < owner or source = owner and source_place < place").drop("key")

    common = shared.where(F.col("holders") > FEW_HOLDERS)
    span = LEAST_WORDS - SEED_WORDS
    ahead = Window.partitionBy("owner").orderBy("place").rangeBetween(0, span)
    stretch = common.select("owner", "place", (F.max("place").over(ahead) - F.col("place")).alias("reach"), F.bit_xor(F.xxhash64("key")).over(ahead).alias("all"))
    stretch = stretch.where(F.col("reach") > span - SEED_WINDOW).select(F.xxhash64("all", "reach").alias("key"), "owner", "place", "reach")
    common = common.select("key", "owner", "place", F.lit(0).alias("reach")).unionByName(stretch)
    origin = common.groupBy("key", "reach").agg(F.min(F.struct("owner", "place")).alias("origin"))
    far = common.join(origin, ["key", "reach"]).select("owner", "place", F.col("origin.owner").alias("source"), F.col("origin.place").alias("source_place"), "reach")
    far = far.where("owner <> source or place <> source_place").withColumn("step", F.explode(F.array_distinct(F.array(F.lit(0), "reach"))))
    return near.unionByName(far.select("owner", F.expr("place + step").alias("place"), "source", F.expr("source_place + step").alias("source_place")))


def _covered(passages: DataFrame) -> DataFrame:
    """``(owner, covered)``: where texts have passages, also as the source of others."""
    places = passages.select("owner", "start", "end").union(passages.select("source", "source_start", "source_end")).distinct()
    earlier = Window.partitionBy("owner").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("reach", F.max("end").over(earlier)).where("reach is null or reach < end")
    return places.groupBy("owner").agg(F.collect_list(F.struct("start", "end")).alias("covered"))


def _is_open(start: str, end: str) -> Column:
    return F.expr(f"covered is null or not exists(covered, x -> x.start <= {start} and x.end >= {end})")


def _pairs(common: DataFrame, covered: DataFrame) -> DataFrame:
    """Two common seeds of a text at a time, some words apart, and whether the text has no passage there.

    Of a seed that recurs within a few words, as in a text that repeats one word, the first place counts.
    """
    seeds = common.withColumn("last", F.lag("place", 1, -LEAST_WORDS - 1).over(Window.partitionBy("owner", "key").orderBy("place")))
    ahead = Window.partitionBy("owner").orderBy("place").rangeBetween(APART, LEAST_WORDS)
    seeds = seeds.withColumn("others", F.collect_list(F.struct("key", "place", "last")).over(ahead)).where(f"place - last > {LEAST_WORDS}")
    pairs = seeds.join(covered, "owner", "left").withColumn("other", F.explode("others")).where(f"other.last < place + {APART}")
    return pairs.select("key", F.col("other.key").alias("other"), "owner", "place", F.col("other.place").alias("to"), _is_open("place", f"other.place + {SEED_WORDS}").alias("open"))


def _links_of_pairs(shared: DataFrame, covered: DataFrame) -> DataFrame:
    """Links as of :func:`_links` between all texts that have the same two common seeds, if one of them has no passage there."""
    common = shared.where(F.col("holders") > FEW_HOLDERS).select("key", "owner", "place")
    # most common seeds lie in passages that are known by now: only those of the other places are paired in all texts
    keys = _pairs(common, covered).where("open").select(F.explode(F.array("key", "other")).alias("key")).distinct().checkpoint()
    common = common.join(F.broadcast(keys) if keys.count() < BROADCAST_KEYS else keys, "key", "left_semi")
    pairs = _pairs(common, covered).select(F.xxhash64("key", "other").alias("pair"), "owner", "place", "to", "open")
    holders = Window.partitionBy("pair")
    pairs = pairs.withColumn("any", F.max("open").over(holders)).withColumn("n", F.count("*").over(holders)).where("any and n > 1").drop("any", "n").checkpoint()
    others = pairs.select("pair", F.col("owner").alias("source"), F.col("place").alias("source_place"), F.col("to").alias("source_to"))
    met = pairs.where("open").join(others, "pair").where("owner <> source or place <> source_place")
    first, second = F.struct("owner", "place", "to"), F.struct(F.col("source").alias("owner"), F.col("source_place").alias("place"), F.col("source_to").alias("to"))
    met = met.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    ends = F.array(*[F.struct(F.col(f"a.{c}").alias("place"), F.col(f"b.{c}").alias("source_place")) for c in ("place", "to")])
    return met.select(F.col("a.owner").alias("owner"), F.col("b.owner").alias("source"), F.inline(ends))


def _where_open(passages: DataFrame, covered: DataFrame) -> DataFrame:
    """The passages in places without one so far, given for the text that has none there."""
    both = passages.join(covered, "owner", "left").withColumn("open", _is_open("start", "end")).drop("covered")
    both = both.join(covered.withColumnRenamed("owner", "source"), "source", "left").withColumn("source_open", _is_open("source_start", "source_end"))
    swapped = [("owner", "source"), ("source", "owner"), ("start", "source_start"), ("end", "source_end"), ("source_start", "start"), ("source_end", "end")]
    return both.where("open or source_open").select(*[F.when(F.col("open"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in swapped], "identity")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, end, source_doc_id, source_start, source_end, identity)`` for passages seen elsewhere.

    Positions count words, ends exclusive. Each passage is tied to one other place that has it, so a passage
    in n documents gives about n rows, not pairs of all; one that lies within another of its text is left out. Copies of a whole text are tied to the one with the
    smallest id. Null and short texts have no passages; a null ``doc_id`` is kept as it is.
    """
    require_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    keyed = rows.withColumn("owner", F.xxhash64("text"))
    texts = keyed.select("doc_id", "owner", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]++")), F.lit(0)).alias("words")).checkpoint()

    def keys(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part, data, offsets in pieces(batch):
            words = split_words(data, offsets)
            at, row = seeds(words.hashes, words.first)
            found = windows(words.hashes, SEED_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
            yield part.column("owner").to_numpy(), np.bincount(row, minlength=part.num_rows), mix(found), at - words.first[row]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches, found, at = batch.column("matches"), [], []
            pairs = matches.flatten()
            place, source = pairs.field("place").to_numpy(), pairs.field("source_place").to_numpy()
            edges = np.append(0, np.cumsum(matches.value_lengths().to_numpy()))
            for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
                for passage in chain(_runs(place[a:b].astype(np.int64), source[a:b].astype(np.int64))):
                    found.append(passage)
                    at.append(i)
            index = pa.array(at, pa.int64())
            ends = [batch.column(c).take(index) for c in ("owner", "source")]
            columns = [pa.array([f[k] for f in found], kind) for k, (_, kind) in enumerate([*_PASSAGE[:4], ("sure", pa.bool_())])]
            yield pa.RecordBatch.from_arrays([*ends, *columns], ["owner", "source", *[n for n, _ in _PASSAGE[:4]], "sure"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch):
                words = split_words(data, offsets)
                short, edges = words.hashes.astype(np.uint32), words.first.tolist()
                spelt = pa.array([short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("owner"), spelt], ["owner", "spelt"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [n for n, _ in _PASSAGE]
        for batch in batches:
            found, at = [], []
            ranges = np.stack([batch.column(n).to_numpy() for n in names[:4]], 1).astype(np.int64)
            skip = np.maximum(0, ranges[:, ::2] - MARGIN)
            texts = [batch.column(c).cast(pa.large_binary()) for c in ("words", "source_words")]
            edges = [np.frombuffer(t.buffers()[1], np.int64)[t.offset : t.offset + len(t) + 1] // 4 for t in texts]
            a, b = (np.frombuffer(t.buffers()[2], np.uint32) for t in texts)
            first, last = np.stack([e[:-1] for e in edges], 1), np.stack([e[1:] for e in edges], 1)
            start, end = first + ranges[:, ::2] - skip, first + ranges[:, 1::2] - skip
            before, after = extend(a, b, start - 1, start - first, -1), extend(a, b, end, last - end, 1)
            long = (end + after - start + before)[:, 0] >= LEAST_WORDS
            for i in np.flatnonzero(long).tolist():
                place = [int(v) for pair in zip(start[i], end[i], strict=True) for v in pair]
                passage = align(a, b, *place, tuple(before[i].tolist()), tuple(after[i].tolist()))
                if passage:
                    shift = (first[i] - skip[i]).tolist()
                    found.append((passage[0] - shift[0], passage[1] - shift[0], passage[2] - shift[1], passage[3] - shift[1], passage[4]))
                    at.append(i)
            ends = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("owner", "source")]
            columns = [pa.array([f[k] for f in found], kind) for k, (_, kind) in enumerate(_PASSAGE)]
            yield pa.RecordBatch.from_arrays([*ends, *columns], ["owner", "source", *names])

    def part_of(start: str, end: str) -> Column:
        skip = f"greatest(0, {start} - {MARGIN})"
        return F.expr(f"substring(spelt, 4 * {skip} + 1, 4 * ({end} + {MARGIN} - {skip}))")

    shared = repeated_keys(keyed.select("owner", "text"), keys, bucket_count(rows)).select("key", "owner", "place", "holders").checkpoint()

    def find(links: DataFrame, few: bool = False) -> DataFrame:
        """The passages among linked seeds; with ``few``, only the texts in question are read again."""
        pairs = links.groupBy("owner", "source").agg(F.collect_set(F.struct("place", "source_place")).alias("matches"))
        chains = pairs.where(F.size("matches") > 1).mapInArrow(link, "owner long, source long, start int, end int, source_start int, source_end int, sure boolean")
        # a chain within one that is sure to be a passage needs no comparison
        sooner = Window.partitionBy("owner").orderBy("start", F.desc("end"), F.desc("sure"), "source", "source_start").rowsBetween(Window.unboundedPreceding, -1)
        if not few:
            chains = chains.withColumn("reach", F.max(F.when(F.col("sure"), F.col("end"))).over(sooner)).where("reach is null or reach < end").drop("reach")
        chains = chains.drop("sure").checkpoint()
        read = keyed.select("owner", "text")
        if few:
            read = read.join(F.broadcast(chains.select("owner").union(chains.select("source")).distinct()), "owner", "left_semi")
        spelt = read.mapInArrow(spell, "owner long, spelt binary").dropDuplicates(["owner"])
        chains = chains.join(spelt.withColumnRenamed("owner", "source"), "source").withColumn("source_words", part_of("source_start", "source_end")).drop("spelt")
        chains = chains.join(spelt, "owner").withColumn("words", part_of("start", "end")).drop("spelt")
        return chains.mapInArrow(compare, "owner long, source long, start int, end int, source_start int, source_end int, identity double").checkpoint()

    found = find(_links(shared))
    covered = _covered(found)
    passages = found.unionByName(_where_open(find(_links_of_pairs(shared, covered), few=True), covered))
    earlier = Window.partitionBy("owner").orderBy("start", F.desc("end"), F.desc("identity"), "source", "source_start").rowsBetween(Window.unboundedPreceding, -1)
    passages = passages.withColumn("reach", F.max("end").over(earlier)).where("reach is null or reach < end").drop("reach")

    first = texts.groupBy("owner").agg(F.min("doc_id").alias("source_doc_id"), F.first("words").alias("words"), F.count("*").alias("copies"))
    sources = first.select(F.col("owner").alias("source"), "source_doc_id")
    columns = ["doc_id", "start", "end", "source_doc_id", "source_start", "source_end", "identity"]
    partial = passages.join(sources, "source").join(texts.select("doc_id", "owner"), "owner").select(columns)
    copied = first.where((F.col("copies") > 1) & (F.col("words") >= LEAST_WORDS)).drop("words")
    whole = texts.join(copied, "owner").where(~F.col("doc_id").eqNullSafe(F.col("source_doc_id")))
    zero, one = F.lit(0), F.lit(1.0)
    whole = whole.select("doc_id", zero.alias("start"), F.col("words").alias("end"), "source_doc_id", zero.alias("source_start"), F.col("words").alias("source_end"), one.alias("identity"))
    return partial.unionByName(whole)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share, each tied to one other place that has it."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
