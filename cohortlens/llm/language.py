"""Recognises the language of a text by how well known text of each language helps to compress it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

#: Labelled texts per language to learn from, and characters taken from each; both bound the dictionaries.
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 400
#: Bytes that are compressed at once. In longer pieces a text would help itself more than the dictionary does.
PIECE_BYTES = 2048
#: Share of bytes that the best dictionary has to save against the second best for a safe answer.
LEAST_MARGIN = 0.02
#: Compression level; from 6 on, matches of a few letters are found, and they tell languages apart.
LEVEL = 6
UNKNOWN = "und"
#: Digits and punctuation say nothing about a language and become spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text for one dictionary per language, from ``labelled (doc_id, text, lang)``.

    Takes up to ``SAMPLE_TEXTS`` texts per language, chosen by a hash of the text, from the middle of each.
    Rows without text or language are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.expr("row_number() over (partition by lang order by key)")
    chosen = usable.select("lang", F.xxhash64("text").alias("key")).distinct().withColumn("n", order).where(F.col("n") <= SAMPLE_TEXTS)
    excerpt = F.substring("text", F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - SAMPLE_CHARS // 2), F.lit(SAMPLE_CHARS)).alias("text")
    keyed = usable.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"])
    rows = keyed.groupBy("lang", "key").agg(F.min(excerpt).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows):
        texts.setdefault(r["lang"], []).append(r["text"].lower())
    return {lang: b" ".join("\n".join(parts).encode().translate(_PLAIN).split()) for lang, parts in texts.items()}


class Compressors:
    """One compressor with a raw-content dictionary per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs, self.each = sorted(samples), []
        for lang in self.langs:
            known = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.each.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language whose dictionary gives the fewest bytes, and the share it saves against the second."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = b" ".join(text.lower().encode("utf-8", "replace").translate(_PLAIN).split())
        parts = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in parts) for c in self.each]
        ranked = sorted(zip(sizes, self.langs, strict=True))
        return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0


def identify_language(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for each row of ``documents (doc_id, text)``.

    ``accepted`` is false where the two best languages are too close. A text that is null or has no letter
    is ``und`` with score 0. Only the text counts; repeated rows each give a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(shared.value)
        for batch in batches:
            found = [compressors.classify(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[1] >= LEAST_MARGIN for f in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(classify, "doc_id long, lang_pred string, score double, accepted boolean")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out to measure."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    samples = learn_languages(documents.where(~_held_out(F.col("doc_id"))))
    found = identify_language(documents, samples)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
