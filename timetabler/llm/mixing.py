"""Mix document sources to target weights.

A source's share of the mix follows its weight, but no source is read more
than a number of times (epochs): what it can't supply is shared out again
among the others until every target can be met.  A source is then read as
often as its target asks, as whole passes over all its documents and one
fractional pass over a seeded selection of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents, landed, spare_name
from timetabler.operators.ordering import number_rows

MOST_EPOCHS = 3
#: The hash of a document puts it in one of so many cells of its source.
CELLS = 1024

CUTS = "source string, cuts map<int, int>"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, budget: float, most_epochs: float) -> float:
    """Words per unit of weight at which the sources' targets add up to
    ``budget``, or infinity if even full use falls short."""
    most = most_epochs * F.col("source_size")
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level > most
        supplied, weight, now = sources.agg(F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))),
                                            F.count(F.when(above, 1))).first()
        if now == full:
            return level
        if not weight:
            return float("inf")
        level, full = max(0.0, budget - (supplied or 0)) / weight, now


def cut_points(rows: pd.DataFrame) -> pd.DataFrame:
    """Cells of one source that its fractional pass takes: in each size class
    those below a cut.  What a class takes too much or too little is made good
    by the next smaller one, so the end is off by a small document at most."""
    cuts, owed = {}, 0.0
    for size_class, own in sorted(rows.groupby("size_class"), reverse=True):
        own = own.sort_values("cell")
        owed += own["fraction"].iloc[0] * own["words"].sum()
        reached = np.concatenate([[0], own["words"].cumsum()])
        k = int(np.abs(reached - owed).argmin())
        owed -= reached[k]
        cuts[int(size_class)] = int(own["cell"].iloc[k - 1]) + 1 if k else 0
    return pd.DataFrame({"source": [rows["source"].iloc[0]], "cuts": [cuts]})


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: int = MOST_EPOCHS, seed: int = 17,
          doc_id: str = "doc_id", text: str = "text", source: str = "source", name: str = "mix") -> DataFrame:
    """Add struct column ``name``: size (words), source_size, target (words of
    the source in the mix) and copies (how often the mix takes the row).

    ``weights`` has source and weight; a source without a weight is left out
    (0 copies).  ``share`` is the mix's size in units of all documents.  A null
    source is a source of its own.  A text without words has size 0 and is
    taken like others, but adds nothing.  Rows that are equal in id and text
    get equal copies.  The same input and seed give the same mix.  A column that
    is already called ``name`` is replaced."""
    planned_source, own_plan = spare_name(docs, "_s"), spare_name(docs, "_plan")
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), F.crc32(text))
    own = F.struct(word_count(text).alias("size"), F.pmod(draw, F.lit(CELLS)).cast("int").alias("cell"))
    size_class = F.floor(F.log2(f"{name}.size") / 2).cast("int")
    sized = docs.withColumn(name, own).withColumn(name, F.struct(f"{name}.*", F.coalesce(size_class, F.lit(-1)).alias("size_class")))
    cells = landed(sized.groupBy(F.col(source).cast("string").alias("source"), f"{name}.size_class", f"{name}.cell")
                   .agg(F.sum(f"{name}.size").alias("words")), "mix_cells")
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = landed(sizes.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")))
                     .drop("_s"), "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most = most_epochs * F.col("source_size")
    target = F.least(most.cast("double"), F.col("weight") * F.lit(water_level(sources, share * total, most_epochs)))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = sources.withColumn("target", target).select("source", "source_size", "target", F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("fraction"))
    cuts = (cells.join(plan.select(F.col("source").alias("_s"), "fraction"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .groupBy("source").applyInPandas(cut_points, CUTS).withColumnRenamed("source", "_s"))
    plan = landed(plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")))
                  .select(F.col("_s").alias(planned_source), F.struct("source_size", "target", "whole", "cuts").alias(own_plan)), "mix_plan")
    extra = F.col(f"{name}.cell") < F.col(f"{own_plan}.cuts")[F.col(f"{name}.size_class")]
    copies = F.coalesce(F.col(f"{own_plan}.whole") + extra.cast("long"), F.lit(0))
    return (sized.join(plan, sized[source].cast("string").eqNullSafe(plan[planned_source]), "left")
            .withColumn(name, F.struct(f"{name}.size", f"{own_plan}.source_size", f"{own_plan}.target", copies.alias("copies")))
            .drop(planned_source, own_plan))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), source: str = "source") -> DataFrame:
    """Weights that repeat over the sources in code-point order, null last."""
    sources = docs.select(F.col(source).cast("string").alias("source")).distinct()
    turn = F.pmod(F.col("position") - 1, F.lit(len(cycle)))
    return (number_rows(sources, [F.col("source").asc_nulls_last()])
            .select("source", F.element_at(F.array(*map(F.lit, cycle)), turn + 1).alias("weight")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    name = spare_name(docs, "_mix")
    taken = mixed(docs, cycled_weights(docs), name=name)
    return taken.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies").cast("int")))).drop(name)


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, and the words it gets from it."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return (mixed(docs, cycled_weights(docs))
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source"))
