"""Counts the tokens of texts with a given tokenizer.

Only lengths leave a task. Texts are split at safe places, where no token can reach over: before white
space. So the tokens of a text are those of its segments, and a segment that occurs often is encoded once
for each task. New segments are encoded in groups of about the same number of bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.sources.tables import read_table

#: Characters of a text that are split at once, bytes that are encoded at once, and segments that a task remembers.
WINDOW_CHARS, GROUP_BYTES, REMEMBERED = 262_144, 1_000_000, 500_000
#: Texts that are taken out of a batch at once.
ROWS = 256
#: Tokens that a document may have by default.
TOKEN_LIMIT = 1024
_MARK = "▁"
#: White space as tokenizers know it; Python's own class has four control characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEGMENT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_NEXT_SPACE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
#: A single space between other characters stands for the mark that the next segment gets anyway, so it is left out.
_WORD_SPACE = re.compile(f"(?<=[^\\s{_MARK}]) (?=[^\\s{_MARK}])")


def _windows(text: str, size: int) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut before white space."""
    at = 0
    while len(text) - at > size and (cut := _NEXT_SPACE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=4)
def _load(model: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], Callable[[str], Iterable[list[str]]]]:
    """Functions that count the tokens of each text, and that split a text into lists of segments."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return lengths, lambda text: map(_SEGMENT.findall, _windows(text, WINDOW_CHARS))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    lengths = lambda texts: [len(e) for e in pieces.encode(texts, num_threads=1, add_bos=False, add_eos=False)]
    # words are separate if no piece reaches over a word's start and each text gets a mark in front
    marked = pieces.encode("a", out_type=str)[0].startswith(_MARK)
    if marked and not any(_MARK in pieces.id_to_piece(i).lstrip(_MARK) for i in range(len(pieces))):
        return lengths, lambda text: [_WORD_SPACE.split(text)]
    return lengths, lambda text: [[text]]


class TokenCounter:
    """Counts tokens of texts and remembers the counts of their segments."""

    def __init__(self, model: bytes, kind: str):
        self.lengths, self.split = _load(model, kind)
        self.known: dict[str, int] = {}

    def _learn(self, segments: set[str]) -> None:
        group, held = [], 0
        for segment in segments:
            group.append(segment)
            held += len(segment)
            if held >= GROUP_BYTES:
                self.known.update(zip(group, self.lengths(group), strict=True))
                group, held = [], 0
        if group:
            self.known.update(zip(group, self.lengths(group), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals, waiting, held = [0] * len(texts), [], 0
        for row, text in enumerate(texts):
            for segments in self.split(text):
                waiting.append((row, segments))
                held += len(segments)
                if held >= WINDOW_CHARS:
                    self._add(totals, waiting)
                    waiting, held = [], 0
        self._add(totals, waiting)
        return totals

    def _add(self, totals: list[int], waiting: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({s for _, segments in waiting for s in segments if s not in self.known})
        for row, segments in waiting:
            totals[row] += sum(map(self.known.__getitem__, segments))


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``documents (doc_id, text)``.

    ``tokenizer`` is the path of a ``.json`` file of the library tokenizers or a ``.model`` file of
    sentencepiece; it is read here and sent to the tasks. No tokens are added at the ends. Special tokens
    inside texts count as the library reads them by default. A null or empty text has no tokens. Repeated
    rows each give a row, and other columns are ignored. A run without white space is never split.
    """
    with open(tokenizer, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((file.read(), os.path.splitext(tokenizer)[1]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            tokens = []
            for at in range(0, len(texts), ROWS):
                tokens += counter.count(texts.slice(at, ROWS).to_pylist())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document; by default those of ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), tokenizer)
