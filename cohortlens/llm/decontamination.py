"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Text becomes a template: numbers, names and units turn into typed placeholders, a name of several
words into one. Windows of a document's template are looked up among those of the benchmark. Where
enough windows of an item follow one another in its order, also with words put in or left out between
them, its names have to be replaced consistently. Numbers and units may take any value.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.hashing import LOWER, MARKS, column_bytes, distinct, mix, pieces, split_words, windows, word_hashes
from cohortlens.sources.tables import read_table

#: Words in a window, the least words that an item needs, and the share of its windows that must line up.
WINDOW, LEAST_WORDS, LEAST_SHARE = 8, 5, 0.5
#: Literal words that a window needs; with fewer, its placeholders would match anything, so values count.
LEAST_LITERAL = 4
#: Characters of benchmark text that are looked up at once; more text takes more passes over the documents.
BLOCK_CHARS = 20_000_000
#: Units of measurement and currency that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent degree degrees cent cents dollar dollars euro euros watt watts volt volts"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_DIGIT, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_UPPER[ord("A") : ord("Z") + 1] = True


def _unit_hashes() -> np.ndarray:
    data, offsets = column_bytes(pa.array(UNITS))
    return np.sort(word_hashes(data, offsets[:-1], offsets[1:]))


_UNIT_HASHES = _unit_hashes()


class Template:
    """The words of some rows, and their terms: literal words and typed placeholders."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        plain = data.copy()
        inner = np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1 if len(data) > 2 else np.zeros(0, np.int64)
        plain[inner[_DIGIT[data[inner - 1]] & _DIGIT[data[inner + 1]]]] = ord("0")  # 1,250.5 is one word
        words = split_words(plain, offsets, MARKS)
        word = MARKS[plain[words.starts]] == 1
        before = np.append(0, np.cumsum(word))
        starts, ends = words.starts[word], words.ends[word]
        ends_sentence = np.isin(data[np.maximum(starts - 1, 0)], np.frombuffer(b'\n"', np.uint8)) | np.isin(data[np.maximum(starts - 2, 0)], np.frombuffer(b".!?:\n", np.uint8))
        self.first = before[words.first]
        first_word = np.zeros(len(starts) + 1, bool)
        first_word[self.first[:-1]] = True
        self.values = word_hashes(LOWER[data], starts, ends)
        number = _DIGIT[data[starts]]
        unit = np.append(False, number[:-1]) & np.isin(self.values, _UNIT_HASHES)
        capital = _UPPER[data[starts]] & (ends - starts > 1) & ~_UPPER[data[np.minimum(starts + 1, max(len(data) - 1, 0))]]
        name = capital & ~first_word[:-1] & ~ends_sentence & ~number
        in_row = self.values ^ mix(np.repeat(np.arange(len(offsets) - 1), np.diff(self.first)).astype(np.uint64))
        name |= capital & np.isin(in_row, in_row[name])  # a name elsewhere in the row is one at the start, too
        self.words = self.values
        slots = number * _NUMBER + name * _NAME + unit * _UNIT
        joined = np.append(False, name[1:] & name[:-1] & (starts[1:] - ends[:-1] == 1)) & ~first_word[:-1] if len(name) else name
        begin = np.flatnonzero(~joined)
        self.term = np.cumsum(~joined) - 1
        self.slots, self.values = slots[begin], self.words[begin].copy()
        for at in np.flatnonzero(joined).tolist():  # a name's value depends on all its words, in order
            self.values[self.term[at]] = mix(self.values[self.term[at], None] ^ self.words[at])[0]
        self.hashes = np.where(self.slots > 0, self.slots, self.values)
        self.first_word, self.first = self.first, np.searchsorted(begin, self.first)
        self.begin = begin

    def windows(self, width: int, verbatim: bool) -> np.ndarray:
        """Hashes of every run of terms as a template, or of every run of words, which finds verbatim copies anywhere.

        Runs with few literal words have their values in the template, too.
        """
        if verbatim:
            return windows(self.words, width)
        literal = np.append(0, np.cumsum(self.slots == 0))
        every = windows(self.hashes, width)
        few = literal[width:] - literal[:-width] < min(LEAST_LITERAL, width) if len(every) else np.zeros(0, bool)
        return np.where(few, windows(self.values, width), every)


def _in_order(hits: list[tuple[int, int, bool]]) -> list[tuple[int, int, bool]]:
    """The longest sequence of hits ``(place in the text, place in the item, ...)`` that ascends in both."""
    hits = sorted(hits, key=lambda h: (h[0], -h[1]))
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(hits)
    for n, hit in enumerate(hits):
        at = bisect_left(ends, hit[1])
        before[n] = last[at - 1] if at else -1
        ends[at : at + 1], last[at : at + 1] = [hit[1]], [n]
    chain, n = [], last[-1]
    while n >= 0:
        chain.append(hits[n])
        n = before[n]
    return chain[::-1]


class Benchmark:
    """Windows of benchmark items by hash, and the items' templates to compare names with."""

    def __init__(self, items: list[tuple]):
        items = [x for x in items if x[1]]
        data, offsets = column_bytes(pa.array([x[1] for x in items], pa.string()))
        self.ids, self.text = [x[0] for x in items], Template(data, offsets)
        words, terms = np.diff(self.text.first_word), np.diff(self.text.first)
        self.width = np.minimum(terms, WINDOW)
        self.count = terms - self.width + 1
        self.tables = {}
        for verbatim, first, size in ((False, self.text.first, terms), (True, self.text.first_word, words)):
            widths = np.minimum(size, WINDOW)
            for width in distinct(widths[words >= LEAST_WORDS]).tolist():
                own = np.flatnonzero((widths == width) & (words >= LEAST_WORDS))
                n = size[own] - width + 1
                item = np.repeat(own, n)
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[item]
                hashes = self.text.windows(width, verbatim)[at]
                place = np.minimum((self.text.term[at] if verbatim else at) - self.text.first[item], self.count[item] - 1)
                order = np.argsort(hashes, kind="stable")
                known = np.zeros(1 << 20, bool)
                known[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
                self.tables[verbatim, width] = known, hashes[order], item[order], place[order]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, bool, int]]:
        """``(row, item, share of the item's windows, values changed, first word)`` of each item found."""
        text = Template(data, offsets)
        hits: dict[tuple[int, int], dict[tuple[int, int], bool]] = {}
        for (verbatim, width), (known, hashes, item, place) in self.tables.items():
            every, first = text.windows(width, verbatim), text.first_word if verbatim else text.first
            at = np.flatnonzero(known[(every & np.uint64((1 << 20) - 1)).astype(np.int64)])
            low, high = np.searchsorted(hashes, every[at], "left"), np.searchsorted(hashes, every[at], "right")
            row = np.searchsorted(first, at, "right") - 1
            found = (high > low) & (at + width <= first[np.minimum(row + 1, len(first) - 1)])
            at, row, low, high = at[found], row[found], low[found], high[found]
            start = text.term[at] if verbatim else at
            for r, p, a, b in zip(row.tolist(), start.tolist(), low.tolist(), high.tolist(), strict=True):
                for i, q in zip(item[a:b].tolist(), place[a:b].tolist(), strict=True):
                    hits.setdefault((r, i), {}).setdefault((p, q), not verbatim)
        for (row, i), places in hits.items():
            best = max(self._matches(text, i, [(p, q, template) for (p, q), template in places.items()]), default=None)
            if best:
                yield row, i, best[0], best[1], int(text.begin[best[2]] - text.first_word[row])

    def _matches(self, text: Template, i: int, hits: list[tuple[int, int, bool]]) -> Iterator[tuple[float, bool, int]]:
        """``(share, values changed, first term)`` where enough windows line up, at one offset or at several near ones."""
        need, near = LEAST_SHARE * self.count[i], max(WINDOW, int(self.count[i]) // 4)
        by_offset: dict[int, list] = {}
        for hit in hits:
            by_offset.setdefault(hit[0] - hit[1], []).append(hit)
        offsets, end = sorted(by_offset), 0
        groups = [sorted(x) for x in by_offset.values()]
        for n, offset in enumerate(offsets):
            before = end
            while end < len(offsets) and offsets[end] <= offset + near:
                end += 1
            if end > before and end - n > 1:
                groups.append(_in_order([h for o in offsets[n:end] for h in by_offset[o]]))
        width = int(self.width[i])
        for group in groups:
            # windows between two hits count, too, if at most one of the item's words there has no match
            lined_up = len(group) + sum(
                b[1] - a[1] - 1 for a, b in zip(group[:-1], group[1:], strict=True) if b[1] - a[1] <= width + 1 and b[0] - a[0] <= width + near
            )
            if lined_up >= need:
                fits, changed = self._compare(text, i, group, width)
                if fits:
                    yield float(lined_up / self.count[i]), changed, group[0][0]

    def _compare(self, text: Template, i: int, group: list[tuple[int, int, bool]], width: int) -> tuple[bool, bool]:
        """Whether names replace one another one to one, and whether any value changed."""
        words = sorted({(p + j, q + j) for p, q, template in group if template for j in range(width)})
        if not words:
            return True, False
        ours, theirs = np.array(words).T
        theirs = theirs + self.text.first[i]
        old, new, slot = self.text.values[theirs], text.values[ours], self.text.slots[theirs]
        names = set(zip(old[slot == _NAME].tolist(), new[slot == _NAME].tolist(), strict=True))
        one_to_one = len({a for a, _ in names}) == len(names) == len({b for _, b in names})
        return one_to_one, bool((old != new)[slot > 0].any())


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of bounded size, each small enough to send to all tasks."""
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // BLOCK_CHARS
    for b in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b)
        yield Benchmark([tuple(r) for r in part.collect()])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, reworded, first_word)``: benchmark items that documents contain.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``reworded`` says
    that numbers, names or units differ. Null and empty texts contain nothing, and an item of fewer than
    five words is too short to be told from ordinary text. Repeated rows each give their rows.
    """
    found = None
    for block in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data, offsets in pieces(batch):
                    hits = list(shared.value.search(data, offsets))
                    rows = pa.array([h[0] for h in hits], pa.int64())
                    ids = pa.array([shared.value.ids[h[1]] for h in hits], pa.int64())
                    rest = [pa.array([h[k] for h in hits], t) for k, t in ((2, pa.float64()), (3, pa.bool_()), (4, pa.int64()))]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), ids, *rest], ["doc_id", "item_id", "share", "reworded", "first_word"])

        part = documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, share double, reworded boolean, first_word long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    for block in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data, offsets in pieces(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[h[0] for h in shared.value.search(data, offsets)]] = False
                    yield part.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, kinds)
    return documents


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
