"""Finds and masks personal data with column expressions only.

Patterns propose spans, checksums (Luhn, mod 97) and ranges confirm them, and words nearby raise or
lower a score. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like.

    The patterns use possessive quantifiers and look-behind, so that a long run of letters or digits
    is read once and not from each of its positions. ``rare`` is a text that every match contains.
    """

    name: str
    pattern: str
    rare: str | None
    score: float
    context: str
    base: bool = True


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", None, 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", None, 0.8, "iban|account|bank|konto", base=False),
]
#: Characters on either side in which context words count, and what they add to a score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        plain = F.regexp_replace(value, " ", "")
        turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
        numbers = F.transform(F.array_remove(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
        rest = F.aggregate(numbers, F.lit(0), lambda r, n: ((r * F.when(n > 9, 100).otherwise(10) + n) % 97).cast("int"))
        return (F.length(plain) >= 15) & (rest == 1)
    return F.lit(True)


def _spans(text: Column, hits: Column, rank: int, kind: Kind) -> Column:
    """The confirmed matches of one kind with their places, which follow from the lengths of the text between them."""

    def place(done: Column, both: Column) -> Column:
        start = done["at"] + F.length(both["gap"])
        end = start + F.length(both["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), both["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def rate(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, first + 1, s["end"] - first + CONTEXT_CHARS))
        score = F.when(near.rlike(kind.context), kind.score + CONTEXT_BONUS).otherwise(kind.score)
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"), s["value"].alias("value"), score.alias("score"))

    pairs = F.arrays_zip(F.slice(F.split(text, kind.pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))
    placed = F.aggregate(pairs, start, place, lambda done: done["found"])
    rated = F.transform(F.filter(placed, lambda s: _confirmed(kind.name, s["value"])), rate)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>")
    return F.when(F.size(hits) > 0, rated).otherwise(none)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``: an array of ``(start, rank, end, kind, value, score)``, by start and then kind.

    Per kind, matches are the leftmost that don't overlap; spans of different kinds may. A match that
    fails its check is dropped. A null or empty text has no spans. Repeated rows and texts of any
    length are treated alike, and all other columns stay as they are, but for one named ``personal``.
    """
    # the documents' own columns are packed, so that no name can clash
    own, value = [c for c in documents.columns if c != "personal"], F.col("text")
    found = documents.select(F.col(text).alias("text"), F.struct(*own).alias("row"))
    for k in KINDS:
        hits = F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0))
        if k.rare:
            hits = F.when(F.contains(value, F.lit(k.rare)), hits)
        found = found.withColumn(f"_{k.name}", F.coalesce(hits, F.array().cast("array<string>")))
    spans = [_spans(value, F.col(f"_{k.name}"), rank, k) for rank, k in enumerate(KINDS)]
    found = found.withColumn("personal", F.array_sort(F.concat(*spans)))
    return found.select(*[F.col("row")[c].alias(c) for c in own], "personal")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind, as in ``<email>``; ``n_chars`` follows the new text.

    Of overlapping spans, the first gives the name and the others only extend the masked part.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        label = F.concat(F.lit("<"), s["kind"], F.lit(">"))
        more = F.when(s["start"] >= done["at"], F.array(gap, label)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    found = find_personal_data(documents.select("text", F.struct("*").alias("row")))
    masked = F.when(F.size("personal") > 0, F.aggregate("personal", start, step, join)).otherwise(text)
    new = {"text": masked}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.size("personal") > 0, F.length(masked).cast("long")).otherwise(F.col("row.n_chars"))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def _same(name: str):
    return lambda kind: kind == name


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document: spans of personal data, counts by kind, and a digest of the base kinds' spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = [k.name for k in KINDS if k.base]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, _same(k))).cast("long").alias(f"n_{k}") for k in base]
    kept = F.filter("personal", lambda s: s["kind"].isin(*base))
    scores = F.transform("personal", lambda s: F.round(s["score"], 2)).alias("scores")
    return found.select("doc_id", *counts, F.sha2(written(kept), 256).alias("base_sha256"), written(F.col("personal")).alias("spans"), scores)
