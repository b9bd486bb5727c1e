"""What changes in a total when the things that it counts move."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..schemas import MONEY_SUM


def place_changes(moves: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """Differences of counts and amounts: ``(*place, n, amount)``.

    ``moves`` holds, per changed thing, the structs ``old`` and ``new`` with
    its place and its ``amount``.  The old place loses it and the new one gains
    it.  A struct that is null, or has a null in its place, counts nowhere.
    """
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("at")),
                    F.struct(F.lit(1).alias("sign"), F.col("new").alias("at")))
    counted = moves.select(F.explode(sides).alias("s")).select("s.sign", "s.at.*").dropna(subset=list(place))
    amount = F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0)).cast(MONEY_SUM)
    return (counted.groupBy(*place).agg(F.sum("sign").alias("n"), amount.alias("amount"))
            .where((F.col("n") != 0) | (F.col("amount") != 0)))
