"""Mixes sources to target weights: temperature over token shares, realised as blocks in random order.

The exponent of the shares is bisected until the mixture has the wanted entropy or no source repeats
too often. Each source's documents fall into blocks by a hash, the blocks are permuted anew for every
pass, and whole passes and blocks are dealt until the source's share of the token budget is met.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

#: Tokens in a block, about; a source has as many blocks as it needs.
BLOCK_TOKENS = 200_000
#: Steps of the bisection; 50 settle the exponent to the last digits.
STEPS = 50


def mixture(tokens: dict[str, int], budget: int | None = None, max_repeats: float = 4.0, entropy: float | None = None) -> tuple[dict[str, float], int]:
    """Weights ``share ** a``, normalised, with the smallest exponent ``a`` that is allowed; and the budget.

    Smaller exponents favour small sources, an exponent above 1 favours large ones. Allowed is what repeats no
    source more than ``max_repeats`` times within the budget and, if ``entropy`` (in nats) is given, has at most
    that entropy. Without a budget, it is the least that uses every source once in full, so that mixing loses no
    document. :class:`ValueError` if no exponent meets both limits.
    """
    tokens = {s: n for s, n in tokens.items() if n}
    total = sum(tokens.values())

    def weights(a: float) -> dict[str, float]:
        raised = {s: (n / max(tokens.values())) ** a for s, n in tokens.items()}
        return {s: w / sum(raised.values()) for s, w in raised.items()}

    def needed(w: dict[str, float]) -> float:
        return budget if budget is not None else max((n / w[s] if w[s] else math.inf for s, n in tokens.items()), default=0)

    def repeats(a: float) -> bool:
        w = weights(a)
        return max((needed(w) * w[s] / n for s, n in tokens.items()), default=0) <= max_repeats * (1 + 1e-9)

    def concentrated(a: float) -> bool:
        return entropy is None or -sum(x * math.log(x) for x in weights(a).values() if x) <= entropy

    def least(allowed: Callable[[float], bool], high: float) -> float:
        low = 0.0
        if allowed(low):
            return low
        for _ in range(STEPS):
            middle = (low + high) / 2
            low, high = (low, middle) if allowed(middle) else (middle, high)
        return high

    # up to 1, a larger exponent means fewer repeats; entropy falls all the way
    widest = next((2.0**i for i in range(STEPS) if concentrated(2.0**i)), None)
    if not repeats(1.0):
        raise ValueError(f"{budget} tokens from sources of {total} repeat some source more than {max_repeats} times")
    exponent = None if widest is None else max(least(repeats, 1.0), least(concentrated, widest))
    if exponent is None or not repeats(exponent):
        raise ValueError(f"no mixture has an entropy of at most {entropy} and repeats no source more than {max_repeats} times")
    found = weights(exponent)
    return found, round(needed(found))


def mix_sources(documents: DataFrame, budget: int | None = None, max_repeats: float = 4.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``(doc_id, source, pass, block, position, n_tokens, weight)``: each row is one use of a document.

    Reading by ``position`` gives a random order of blocks in which the sources are mixed. The budget
    in tokens is split by weight (see :func:`mixture`), and a source's last pass ends with the block that
    meets its share. A null source counts as a source of its own and an id may repeat. Texts without words
    go along with their block; a source that has no other texts gets no weight and is left out.
    """
    require_checkpoint_dir(documents.sparkSession)
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\s]++")), F.lit(0)).cast("long")
    key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    rows = documents.select("doc_id", "source", n_tokens.alias("n_tokens"), key.alias("key")).checkpoint()
    sums = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sources = {r["source"]: r["tokens"] for r in sums.collect()}
    weights, budget = mixture(sources, budget, max_repeats, entropy)
    plan = [(s, w, round(budget * w), sources[s], max(1, sources[s] // BLOCK_TOKENS)) for s, w in weights.items()]
    plan = documents.sparkSession.createDataFrame(plan, "src string, weight double, share long, tokens long, blocks long")

    dealt = rows.join(F.broadcast(plan), rows.source.eqNullSafe(plan.src)).withColumn("block", F.expr("key * blocks div (1L << 40)"))
    blocks = dealt.groupBy("src", "block").agg(F.sum("n_tokens").alias("size"), *[F.first(c).alias(c) for c in ("weight", "share", "tokens")])
    passes = F.explode(F.sequence(F.lit(0), F.expr("cast(share div greatest(tokens, 1L) as int)"))).alias("pass")
    order = F.xxhash64("src", "block", "pass", F.lit(seed))
    used = blocks.select("*", passes).withColumn("order", order)
    # whole passes need no running sum; only the last one does, over a source's blocks in their new order
    last = used.where(F.expr("pass = share div greatest(tokens, 1L)"))
    whole = used.where(F.expr("pass < share div greatest(tokens, 1L)"))
    used = whole.unionByName(_first_blocks(last))
    used = used.select(F.col("src").alias("own"), F.col("block").alias("part"), "pass", F.col("order").alias("position"))
    found = dealt.join(used, F.col("src").eqNullSafe(F.col("own")) & (F.col("block") == F.col("part")))
    return found.select("doc_id", "source", "pass", "block", "position", "n_tokens", "weight")


def _first_blocks(last: DataFrame) -> DataFrame:
    """Blocks of each source's last pass up to what its share still needs.

    Blocks are summed in 1024 ranges of their random order first, so that no window has to hold more
    than those or the blocks of one range.
    """
    ranged = last.withColumn("range", F.shiftright("order", 54))
    before = "sum({}) over (partition by {} order by {} rows between unbounded preceding and 1 preceding)"
    ranges = ranged.groupBy("src", "range").agg(F.sum("size").alias("total"))
    ranges = ranges.withColumn("sooner", F.coalesce(F.expr(before.format("total", "src", "range")), F.lit(0)))
    ranges = ranges.select(F.col("src").alias("own"), F.col("range").alias("part"), "sooner")
    both = ranged.join(ranges, F.col("src").eqNullSafe(F.col("own")) & (F.col("range") == F.col("part")))
    done = F.col("sooner") + F.coalesce(F.expr(before.format("size", "src, range", "order, block")), F.lit(0))
    return both.withColumn("done", done).where(F.expr("done < share % greatest(tokens, 1L)")).select(*last.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All uses of documents in a mixture that favours small sources but repeats none more than four times."""
    return mix_sources(read_table(spark, base_dir, "documents"))
