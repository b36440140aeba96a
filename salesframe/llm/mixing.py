"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a limit. A copy's
virtual finish time is the words its queue has served up to its end, divided by the source's
weight. Serving copies by finish time until the word budget is spent gives each source its
share, and a source that runs dry leaves its share to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows, running_totals, shuffled_range
from salesframe.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (1, 2, 3)
MOST_COPIES = 3

#: Ranges of virtual time over which served words are counted at once.
TIME_RANGES = 4096

#: Copies that one task may put in order. A range of virtual time that holds more is divided again.
MOST_SORTED = 200_000


def source_targets(queues: DataFrame, weight_cycle: tuple = WEIGHT_CYCLE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Weight and target of each source, from ``queues`` (source, size per document).

    Sources in code-point order, null last, take the weights of ``weight_cycle`` in turn. The
    budget is the sum of all sizes. A target stops at ``most_copies`` times its source's size;
    what is left over is shared by weight among the others. Returns source, source_size,
    weight, limit, target and budget: one row per source, so its windows stay small.
    """
    totals = queues.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    weighed = totals.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(named) - 1, F.lit(len(weight_cycle))) + 1).cast("int")))
    limited = weighed.withColumn("limit", F.col("source_size") * most_copies)
    # Sources run dry in the order of limit / weight. One of them runs dry within the budget if
    # serving every source up to that moment costs no more than the budget.
    whole = Window.partitionBy()
    dry = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    sooner = dry.rowsBetween(Window.unboundedPreceding, -1)
    onwards = dry.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cost = (F.coalesce(F.sum("limit").over(sooner), F.lit(0))
            + F.col("limit") / F.col("weight") * F.sum("weight").over(onwards))
    judged = limited.withColumn("budget", F.sum("source_size").over(whole)).withColumn("dry", cost <= F.col("budget"))
    spent = F.coalesce(F.sum(F.when(F.col("dry"), F.col("limit"))).over(whole), F.lit(0))
    sharing = F.sum(F.when(~F.col("dry"), F.col("weight"))).over(whole)
    return judged.withColumn("target", F.when(F.col("dry"), F.col("limit").cast("double")).otherwise(
        (F.col("budget") - spent) * F.col("weight") / sharing)).drop("dry")


def mix_sources(docs: DataFrame, weight_cycle: tuple = WEIGHT_CYCLE, most_copies: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, text and source. Returns doc_id, size (words), source_size, target,
    taken (words taken, repeats counted), copies and finish (virtual finish time of the first
    copy; serving by it keeps the mix even at every moment). Documents are taken whole. After the
    budget is cut, each source adds the one copy that brings it closest to its target. Null texts
    have size 0 and are never taken; a null source is a source. The order comes from hashes of id and
    text, so reruns agree and rows with missing or repeated ids are spread like others; of rows that are
    equal throughout, any may be the one taken. Other columns are left out.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("bigint")
    # Counting words reads every text; the narrow result is kept so that this happens once.
    sized = docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text", F.lit("mix")).alias("place"))
    sized = sized.withColumn("range", shuffled_range(F.col("place"))).checkpoint()
    targets = source_targets(sized, weight_cycle, most_copies).checkpoint()
    queued = running_totals(sized, ["source"], "range", ["place", "doc_id", "size"], "size", "before")
    shares = targets.withColumnRenamed("source", "share_of")
    queued = queued.join(shares, queued["source"].eqNullSafe(shares["share_of"])).drop("share_of").checkpoint()

    def finish(copy: Column) -> Column:
        return (copy * F.col("source_size") + F.col("before") + F.col("size")) / F.col("weight")

    served = queued.filter("size > 0").select(
        "doc_id", "size", "budget", F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), finish)).alias("finish"))
    end = budget_end(served)
    within = F.lit(0)
    for copy in range(most_copies):
        within = within + (F.struct(finish(F.lit(copy)).alias("finish"), F.col("doc_id")) <= F.col("end")).cast("int")
    cut = queued.join(F.broadcast(end), F.lit(True), "left")  # one row
    taken = cut.withColumn("copies", F.when((F.col("size") > 0) & F.col("end").isNotNull(), within).otherwise(0)).drop("end")
    return close_queues(taken, most_copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies", finish(F.lit(0)).alias("finish"))


def budget_end(served: DataFrame, most_sorted: int = MOST_SORTED) -> DataFrame:
    """One row: the last (finish, doc_id) that the budget reaches when copies are served by finish time.

    Words are counted over equal ranges of virtual time, and the range in which the budget ends is
    divided again until one task can put its copies in order. Small sources run dry early, so a
    single division could leave most copies in one range. Only that range's borders reach the driver.
    """
    finish = F.col("finish")
    first, last, budget = served.agg(F.min("finish"), F.max("finish"), F.max("budget")).first()
    used, copies = 0, None
    while first is not None and first < last and (copies is None or copies > most_sorted):
        time = F.floor((finish - first) / (last - first) * (TIME_RANGES - 1))  # the first and last copy are always parted
        ranges = served.filter(finish.between(first, last)).groupBy(time.alias("time")).agg(
            F.sum("size").alias("words"), F.count("*").alias("copies"), F.min("finish").alias("first"), F.max("finish").alias("last"))
        passed = ranges.withColumn("upto", used + F.sum("words").over(Window.orderBy("time")))  # TIME_RANGES rows at most
        border = passed.filter(F.col("upto") > budget).orderBy("time").first()
        if border is None:  # the budget pays for every copy
            return served.agg(F.max(F.struct("finish", "doc_id")).alias("end"))
        first, last, used, copies = border["first"], border["last"], border["upto"] - border["words"], border["copies"]
    in_order = Window.orderBy("finish", "doc_id")
    partly = served.filter(finish.between(first, last)).withColumn("upto", used + F.sum("size").over(in_order))
    reached = served.filter(finish < first).unionByName(partly.filter(F.col("upto") <= budget).drop("upto"))
    return reached.agg(F.max(F.struct("finish", "doc_id")).alias("end"))


def close_queues(taken: DataFrame, most_copies: int) -> DataFrame:
    """Let each source take one more copy where that brings it closer to its target.

    The budget ends inside a document of nearly every source. The copy whose size fits the
    remaining words best stands in for it.
    """
    served = taken.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    served = served.withColumnRenamed("source", "closed").checkpoint()
    open_queue = taken.join(served, taken["source"].eqNullSafe(served["closed"])).filter(
        (F.col("copies") < most_copies) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("missing")))
    fit = F.struct(F.abs(F.col("missing") - F.col("size")), F.col("before"))
    last = open_queue.groupBy("source").agg(F.min_by("before", fit).alias("last_before"), F.lit(1).alias("extra"))
    last = last.withColumnRenamed("source", "last_of")
    joined = taken.join(last, taken["source"].eqNullSafe(last["last_of"]), "left")
    chosen = (F.col("before") == F.col("last_before")) & (F.col("size") > 0)
    return joined.withColumn("copies", F.col("copies") + F.when(chosen, F.col("extra")).otherwise(0))


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The training mix of all documents: every source near its target share of the words."""
    return mix_sources(read_rows(spark, base, "documents", "doc_id", "text", "source"))
