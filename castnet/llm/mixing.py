"""Mixes sources so that each contributes a given share of all words.

Documents are repeated or left out at rates that change the collection as little as the
targets allow: of all rates that give a source its words, entropy balancing takes those
closest to one copy of each document, with no document above a largest rate.  Such rates have
the form min(most, exp(tilt * words)) with one number a source, the solution of a convex dual
problem.  Newton's method finds it for all sources at once.  Every step is an aggregation over
the counted document sizes, since documents of equal size in a source have equal rates.

Rates then become whole copies.  From the largest documents to the smallest, each size makes
up for what rounding the sizes before it has left over, so a source misses its target by about
half of its smallest document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import BROADCAST_ROWS, join_small, stored
from castnet.operators.ordering import dense_positions

#: Copies of one document at most.
MOST_COPIES = 3
#: A source's expected words differ from its target by this share at most.
TOLERANCE = 1e-7
#: Newton steps at most; halving the interval alone gets there in fewer.
MOST_STEPS = 100

#: A source as two columns that are never null, so that documents without a source join too.
SOURCE = ["_unnamed", "_source"]
EXACT = "decimal(38,6)"


def _with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn(SOURCE[0], F.col(source).isNull()).withColumn(SOURCE[1], F.coalesce(F.col(source), F.lit("")))


def source_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``words``, ``weight``) with each one's ``target``: its share by weight of all words.

    No target exceeds ``most`` times the source's words; the others share the excess by
    weight, until none is above.
    """
    capped = F.col("words") * most
    level, before = 0.0, -1.0  # words for each unit of weight
    while level > before:
        full = F.col("weight") * F.lit(level) >= capped
        left, weight = sources.agg(
            F.sum(F.when(full, F.col("words") - capped).otherwise(F.col("words"))),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        level, before = max(level, left / weight) if weight else level, level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), capped).cast("double"))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))


def balance(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """(source, tilt) with which the documents counted in ``sizes`` (source, size, n) reach the sources' targets.

    Sums are decimals, so the result does not depend on the order in which rows arrive.
    """
    log_most = math.log(most)
    state = stored(sources.where("target > 0").select(
        *SOURCE, "target", (F.log(F.col("target") / F.col("words")) - 1).alias("low"), F.lit(log_most).alias("high"),
        F.when(F.col("target") < F.col("words") * most, 0.0).otherwise(log_most).alias("tilt"), F.lit(False).alias("done")))
    few = state.count() <= BROADCAST_ROWS
    for _ in range(MOST_STEPS):
        words = F.col("n") * F.col("size") * _rate(most)
        bends = F.col("tilt") * F.col("size") < log_most
        sums = sizes.join(F.broadcast(state) if few else state, SOURCE).groupBy(*SOURCE, "target", "low", "high", "tilt").agg(
            F.sum(words.cast(EXACT)).cast("double").alias("taken"),
            F.sum(F.when(bends, words * F.col("size")).otherwise(0).cast(EXACT)).cast("double").alias("slope"))
        above = F.col("taken") >= F.col("target")
        done = F.abs(F.col("taken") - F.col("target")) <= F.col("target") * TOLERANCE
        bounds = sums.select(*SOURCE, "target", "tilt", "taken", "slope", done.alias("done"),
                             F.when(above, F.col("low")).otherwise(F.col("tilt")).alias("low"),
                             F.when(above, F.col("tilt")).otherwise(F.col("high")).alias("high"))
        newton = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.nullif("slope", F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = stored(bounds.select(*SOURCE, "target", "low", "high", F.when(F.col("done"), F.col("tilt")).when(
            inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "done"))
        if state.where("not done").isEmpty():
            break
    return state.select(*SOURCE, "tilt")


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size of one source: at most as many rows as the root of twice the source's words."""
    sizes = sizes.sort_values("size", ascending=False)
    size, most = sizes["size"].to_numpy(), sizes["most"].to_numpy()
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for k, words in enumerate(sizes["expected"].to_numpy()):
        owed += words
        copies[k] = min(max(round(owed / size[k]), 0), most[k])
        owed -= float(copies[k] * size[k])
    return sizes[[*SOURCE, "size"]].assign(copies=copies)


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", size: str = "size", id_col: str = "doc_id",
                most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with ``source_size`` (the words of its source), ``target`` (what the mix should take of them) and ``copies``.

    ``docs`` needs only the columns named here; ``size`` counts words and is never null.
    ``weights`` (``source``, ``weight``) has one row a source, the missing source included.
    Sources of other names, or without words, have the target 0.  Equal inputs give equal
    copies: which documents of a size get one more follows a hash of their ids.
    """
    rows = stored(_with_source(docs.select(id_col, source, F.col(size).cast("long").alias(size)), source))
    sizes = stored(rows.groupBy(*SOURCE, F.col(size).alias("size")).agg(F.count(F.lit(1)).alias("n")))
    totals = sizes.groupBy(*SOURCE).agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    shares = _with_source(weights, source).select(*SOURCE, F.col("weight").cast("double").alias("weight"))
    sources = stored(source_targets(stored(totals.join(shares, SOURCE, "left").fillna(0.0, ["weight"])), most))

    sizes = sizes.where("size > 0")
    expected = join_small(sizes, balance(sizes, sources, most), SOURCE, "inner").select(
        *SOURCE, "size", (F.col("n") * F.col("size") * _rate(most)).alias("expected"), (F.col("n") * most).alias("most"))
    copies = expected.groupBy(*SOURCE).applyInPandas(
        _whole_copies, "_unnamed boolean, _source string, size long, copies long")
    plan = stored(copies.join(sizes, [*SOURCE, "size"]).select(
        *SOURCE, F.col("size").alias(size), F.expr("copies div n").alias("_each"), (F.col("copies") % F.col("n")).alias("_more")))

    placed = dense_positions(rows, [*SOURCE, size], [F.xxhash64(id_col), F.col(id_col)], "_place")
    mixed = join_small(join_small(placed, plan, [*SOURCE, size], "left"), sources, SOURCE, "left")
    more = F.when(F.col("_place") < F.col("_more"), 1).otherwise(0)
    return mixed.select(id_col, source, size, F.col("words").alias("source_size"), "target",
                        F.coalesce(F.col("_each") + more, F.lit(0)).cast("long").alias("copies"))
