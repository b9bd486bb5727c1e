"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import work_dir
from .runs import lookup

# Blocks of about equal size that each source is cut into; weights are met to within half a block.
BLOCKS = 256
# How many times as often as the least repeated source the most repeated one may be used.
MAX_REPEATS = 2.0
# Steps of the mixture; every source is spread evenly over them.
STEPS = 1000
SEED = 11


def token_count(text: Column) -> Column:
    """Words of a text and one token for its end; 1 if it is null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def source_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS,
                    target_entropy: float | None = None, rounds: int = 40) -> float:
    """The exponent for source shares: the smallest that meets the target.

    ``sources`` has a positive ``share`` for each source; the shares add up to
    1.  Weights in proportion to share ** exponent are even at 0 and natural
    at 1.  The target is a limit on how unevenly sources are repeated or, if
    given, an entropy (in nats) that the weights must not exceed.  Found by
    bisection.
    """
    if target_entropy is None:
        least, most = sources.agg(F.min("share"), F.max("share")).first()

        def met(exponent: float) -> bool:
            # a source is repeated in proportion to weight / share
            return (most / least) ** (1 - exponent) <= max_repeats
    else:
        def met(exponent: float) -> bool:
            power = F.pow("share", F.lit(exponent))
            total, logs = sources.agg(F.sum(power), F.sum(power * F.log(power))).first()
            return math.log(total) - logs / total <= target_entropy
    low, high = 0.0, 1.0
    if met(low):
        return low
    while not met(high) and high < 64:
        high *= 2
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (low, middle) if met(middle) else (middle, high)
    return high


def mixture_plan(rows: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
                 budget: int | None = None, blocks: int = BLOCKS) -> DataFrame:
    """Which block of which source is used in which step of the mixture.

    ``rows`` has ``origin``, ``block`` and ``tokens``.  Each source is used in
    passes, each a new permutation of its blocks, until its share of the token
    ``budget`` is spent.  Without a budget, the least repeated source is used
    exactly once, so nothing is left out.  Returns ``origin``, ``block``,
    ``pass`` from 1 and ``step``.
    """
    sizes = rows.groupBy("origin", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sources = sizes.groupBy("origin").agg(F.sum("tokens").alias("total")).checkpoint()
    overall = sources.agg(F.sum("total")).first()[0]
    sources = sources.withColumn("share", F.col("total") / F.lit(overall or 1))
    if not overall:
        return sizes.select("origin", "block", F.lit(1).alias("pass"), F.lit(0).alias("step"))
    exponent = source_exponent(sources, max_repeats, target_entropy)
    uses = F.pow("share", F.lit(exponent - 1))
    least, spent = sources.agg(F.min(uses), F.sum(uses * F.col("total"))).first()
    sources = sources.withColumn("uses", uses / F.lit(least) if budget is None else uses * F.lit(budget / spent))
    used = sizes.join(sources, "origin").withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("uses").cast("int"))))
    # at most ``blocks`` rows in each window
    order = Window.partitionBy("origin", "pass").orderBy(F.xxhash64("block", "pass", F.lit(SEED)), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    used = used.withColumn("before", before + (F.col("pass") - 1) * F.col("total"))
    end = F.col("uses") * F.col("total")
    return (used.where(F.col("before") + F.col("tokens") / 2 <= end + 1e-6 * F.col("total"))
            .select("origin", "block", "pass",
                    F.least(F.floor(F.col("before") / end * STEPS), F.lit(STEPS - 1)).cast("int").alias("step")))


def mix_sources(docs: DataFrame, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"), text: str = "text",
                max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
                budget: int | None = None, blocks: int = BLOCKS) -> DataFrame:
    """Repeat documents so that their sources reach the weights of the temperature.

    Returns ``doc`` (a struct of the columns of ``docs``), ``pass`` (1 for a
    document's first use) and ``step``, its place in the mixture: reading the
    steps in order keeps every source's weight throughout.  Documents are
    dealt to blocks by the hash of their ``key`` columns.  A null source
    counts as the source with an empty name.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("origin"),
                       F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int").alias("block"), token_count(F.col(text)).alias("tokens"))
    plan = mixture_plan(rows.select("origin", "block", "tokens"), max_repeats, target_entropy, budget, blocks)
    return lookup(rows.drop("tokens"), plan, ["origin", "block"], "inner").select("doc", "pass", "step")
