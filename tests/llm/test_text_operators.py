"""Corpus operators against brute force over the small tables and over odd rows made up here."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, main_text, passages, personal_data, repeated_bytes
from cohortlens.llm.ngram_join import one_of_each, shingle_components

WORDS = [f"w{i}" for i in range(400)]
ODD = [None, "", "  \n", "one", "one", "A b\tC d e", " ".join(WORDS[:60]), " ".join(WORDS[:60]).upper(), " ".join(WORDS[:58]), "x" * 5000]


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    odd = spark.createDataFrame([(9_000_000 + i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (9_000_006, ODD[6])], "doc_id long, text string")
    small = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    return small.unionByName(odd).withColumn("owner", F.lit("clash")).persist()


@pytest.fixture(scope="module")
def texts(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def _plain(rows):
    return sorted(tuple(-1 if v is None else v for v in r) for r in rows)


def test_components_equal_brute_force(documents, texts):
    sets, held = [], collections.defaultdict(list)
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, own in enumerate(sets):
        for j, common in collections.Counter(j for s in own for j in held[s]).items():
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                root[find(i)] = find(j)
        for s in own:
            held[s].append(i)
    low = {}
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            low[find(i)] = min(doc_id, low.get(find(i), doc_id))
    want = [(doc_id, len(sets[i]), low.get(find(i))) for i, (doc_id, _) in enumerate(texts)]
    found = shingle_components(documents)
    assert _plain(found.select("doc_id", "n_shingles", "component_id").collect()) == _plain(want)
    kept = one_of_each(documents)
    groups = {find(i) for i, s in enumerate(sets) if s}
    assert kept.where(F.length(F.trim("text")) > 0).where("text <> '  \n'").count() == len(groups)
    assert kept.columns == documents.columns


def _without_repeats(texts):
    data = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    seen = collections.Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    want = []
    for doc_id, b in data:
        covered = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        kept = bytes(c for c, gone in zip(b, covered, strict=True) if not gone)
        want.append((doc_id, len(b), sum(covered), len(re.findall(rb"\x01+", bytes(covered))), hashlib.sha256(kept).hexdigest()))
    return want


def test_repeated_bytes_equal_brute_force(documents, texts):
    found = repeated_bytes.remove_repeated_bytes(documents).withColumn("kept", F.sha2("kept", 256))
    assert _plain(found.collect()) == _plain(_without_repeats(texts))


def test_keys_of_repeated_bytes_are_dealt_by_the_size_of_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 1000)
    frame = spark.range(100).select(F.repeat(F.lit("é"), 500).alias("text"))
    assert [repeated_bytes.bucket_count(frame.coalesce(n)) for n in (1, 4)] == [100, 100]


def test_repeated_bytes_of_a_line_in_many_surroundings(spark):
    # made-up texts: one line between different words, whole, shortened or at the edge of a text
    line, draw = " ".join(WORDS[100:160]), random.Random(5)
    texts = []
    for i in range(400):
        around = [" ".join(draw.choices(WORDS, k=draw.choice([0, 3, 40]))) for _ in range(2)]
        texts.append((i, f"{around[0]} {line[draw.choice([0, 0, 30, 99]) :]} {around[1]}"))
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = repeated_bytes.remove_repeated_bytes(frame).withColumn("kept", F.sha2("kept", 256))
    assert _plain(found.collect()) == _plain(_without_repeats(texts))


def test_personal_data_spans(spark):
    # made-up addresses and numbers; the card numbers are well-known test numbers
    rows = [
        ("a@b.c_d@e.f x@y", ["email:0:5", "email:5:11"]),
        ("1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1", ["ip:0:7", "ip:8:15", "ip:26:36"]),
        ("4111 1111 1111 1111--4111111111111112", ["card:0:19"]),
        ("+1 (234) 567-8901++49 170 1234567", ["phone:0:17", "phone:18:33"]),
        ("é𝒳 DE89 3704 0044 0532 0130 00", ["iban:3:30"]),
        ("9 " * 9000, []),
        ("", []),
        (None, []),
    ]
    frame = spark.createDataFrame([(i, t, 1) for i, (t, _) in enumerate(rows)], "doc_id long, text string, kind int")
    found = personal_data.find_personal_data(frame).orderBy("doc_id").collect()
    assert [[f"{s.kind}:{s.start}:{s.end}" for s in r.personal] for r in found] == [want for _, want in rows]
    masked = [r.text for r in personal_data.mask_personal_data(frame).orderBy("doc_id").collect()]
    assert masked[0] == "<email><email> x@y" and masked[4] == "é𝒳 <iban>" and masked[-2:] == ["", None]


def test_benchmark_items_with_other_names_and_numbers(spark):
    # questions made up for the test
    ask = "When {0} has {1} apples and gives {2} apples to {3} how many apples does {4} have left"
    items = spark.createDataFrame([(1, ask.format("Tom", 12, 5, "Anna", "Tom")), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [ask.format("Tom", 12, 5, "Anna", "Tom"), "So. " + ask.format("Peter", 30, 7, "Maria", "Peter"), ask.format("Peter", 30, 7, "Maria", "Karl"), "too short", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_items(documents, items).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(0, 1, False), (1, 1, True)]
    clean = decontamination.without_benchmark_items(documents, items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert clean.columns == documents.columns


def _reworded(spark, item, texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in decontamination.without_benchmark_items(documents, items).collect()}
    return [i not in kept for i in range(len(texts))]


def test_benchmark_items_with_words_put_in_or_left_out(spark):
    # a question made up for the test
    item = "On the way to the old market in London a farmer sold all of the ripe plums that he had picked with Tom before the rain came down"
    texts = [
        item.replace("sold all", "sold nearly all"),
        item.replace("ripe ", ""),
        item.replace("London", "New York").replace("Tom", "Mary Ann"),
        "On the way to the old market we met nobody and then the rain came down",
    ]
    assert _reworded(spark, item, texts) == [True, True, True, False]


def test_benchmark_items_with_numbers_that_coincide(spark):
    # questions made up for the test
    ask = "When Tom has {} apples and gives {} apples to Anna how many apples does Tom have left"
    assert _reworded(spark, ask.format(12, 5), [ask.format(7, 7)]) == [True]
    assert _reworded(spark, ask.format(2, 2), [ask.format(3, 4).replace("Tom", "Peter")]) == [True]


def test_passages_with_small_changes(spark):
    same = WORDS[:55]
    changed = [*same[:20], "other", *same[21:33], *same[34:]]
    fill = iter(f"f{i}" for i in range(10_000))

    def around(words):
        return " ".join([*(next(fill) for _ in range(80)), *words, *(next(fill) for _ in range(80))])

    texts = [around(same), around(same), around(changed), around(same[:25]), around([]), None]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 2
    assert {r.doc_id for r in found} | {r.source_doc_id for r in found} == {0, 1, 2}
    assert all(80 <= r.start <= 84 and 130 <= r.end <= 135 for r in found)


@pytest.fixture(scope="module")
def found_passages(spark):
    fill = iter(f"f{i}" for i in range(100_000))

    def around(words):
        return " ".join([*(next(fill) for _ in range(20)), *words, *(next(fill) for _ in range(20))])

    texts = {}
    for first, copies in ((0, 1), (100, 12)):  # each half of a passage is in one or in many other texts
        words = [f"{first}{w}" for w in WORDS[:80]]
        parts = [words, words, *[words[:40], words[40:]] * copies]
        texts |= {first + i: around(part) for i, part in enumerate(parts)}
    for i in range(1000, 1080, 2):  # every tenth word is replaced
        words = [f"p{i}x{n}" for n in range(60)]
        texts |= {i: " ".join(words), i + 1: " ".join("other" if n % 10 == 4 else w for n, w in enumerate(words))}
    return passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()


def test_passages_whose_parts_are_in_other_texts(found_passages):
    found = [r for r in found_passages if r.doc_id < 1000]
    assert {frozenset((r.doc_id, r.source_doc_id)) for r in found} == {frozenset((0, 1)), frozenset((100, 101))}
    assert {(r.start, r.end, r.source_start, r.source_end) for r in found} == {(20, 100, 20, 100)}


def test_changed_passages_of_lines_that_many_texts_have(spark):
    """Each line is in twelve other texts, so that only both together tell the two texts with the passage."""
    fill = iter(f"f{i}" for i in range(100_000))

    def around(words):
        return " ".join([*(next(fill) for _ in range(20)), *words, *(next(fill) for _ in range(20))])

    texts = {}
    for first in range(0, 1000, 100):
        lines = [[f"{first}{w}" for w in WORDS[i : i + 20]] for i in (0, 20, 40)]
        joined = [[*lines[0], *between, *lines[1], *between[::-1], *lines[2]] for between in (["one"], ["two", "three"])]
        texts |= {first + i: around(part) for i, part in enumerate([*joined, *lines * 12])}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted(sorted((r.doc_id, r.source_doc_id)) for r in found) == [[i, i + 1] for i in range(0, 1000, 100)]
    assert all({(r.start, r.end), (r.source_start, r.source_end)} == {(20, 82), (20, 84)} for r in found)


def test_passages_with_every_tenth_word_replaced(found_passages):
    found = [r for r in found_passages if r.doc_id >= 1000]
    assert {r.doc_id // 2 for r in found} == set(range(500, 540))
    assert all(r.end - r.start >= 55 and r.identity >= 0.88 for r in found)


def test_main_text_drops_what_a_site_repeats(spark):
    page = "<html><body><div class=top-bar>Welcome</div><div><p>Story %d &amp; more<p>next<br>line</div><div id=comments><article>me too</article></div><div>About us</div>"
    pages = [(i, f"http://a.b/{i}", page % i) for i in range(12)] + [(98, "http://c.d", "<main>a<script>'</main>'</script> b"), (99, None, None)]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Story 3 & more\nnext line"
    assert found[98].text == "a b" and found[99].text == "" and found[99].n_chars == 0


def test_main_text_judges_what_articles_repeat(spark):
    """A notice that every article repeats goes; titles, oddly quoted links and copied articles stay."""
    page = '<article><header class="entry-header"><h1>Title %d</h1></header><p>Story <a title="%d" tall">%d</a></p><div class=box>Read on elsewhere</div></article>'
    pages = [(i, f"http://a.b/{i}", page % (i, i, i)) for i in range(12)]
    pages += [(100 + i, f"http://copies.d/{i}", f"<div>Menu {i}</div><article><p>One story</p></article>") for i in range(12)] + [(200, "http://alone.e", "<p>Only page</p>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nStory {i}" for i in range(12)} | {100 + i: "One story" for i in range(12)} | {200: "Only page"}


def test_personal_data_equals_plain_patterns(spark):
    """Counts and places of the base kinds, on made-up texts, against Python's own regular expressions."""
    rng = random.Random(7)
    bits = ["a.b+c@mail.com", "x@y", "1.2.3.4", "1.2.3.4@mail.com", "999.1.1.1", "4111 1111 1111 1111", "4111111111111111@pay.com", "4111-1111-1111-1112", "+1 (234) 567-8901", "+12345678901@x.com", "+123", " ", "  ", "é🙂", "-", ".", "7", "@", "+"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(300)] + [None]
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= sum(c.isdigit() for c in t) <= 15),
    }
    want = []
    for i, text in enumerate(texts):
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, right)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if right(m[0])]
        want.append((i, [(kind, start, end) for start, _, kind, end in sorted(spans)]))
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, _email string")
    found = personal_data.find_personal_data(frame).orderBy("doc_id").collect()
    assert [(r.doc_id, [(s.kind, s.start, s.end) for s in r.personal if s.kind in kinds]) for r in found] == want
    assert {r._email for r in found} == {"mine"}
    named = frame.withColumnRenamed("_email", "personal")
    assert {r.personal for r in personal_data.mask_personal_data(named).collect()} == {"mine"}


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
