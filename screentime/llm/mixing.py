"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled into a queue of their own. A document's
virtual finish time is the number of words of its source up to its end, divided
by the source's target; all queues are served together in the order of these
times. The targets add up to the total budget, so the budget is spent exactly
when the clock reaches 1. The document that a source is serving then is taken
if at least half of it was served. A source whose target exceeds its size is
served again from the start, up to ``most`` times.

The running sums are made in two steps: a queue is cut into pieces by its
shuffled order, the pieces are summed, and only then each piece adds up its own
documents. A source with a third of all rows is so spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentime.session import numbered, staged

#: Pieces of a source's queue; at 10^10 documents in a source, a piece has about 150,000.
PIECES = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words that each source contributes: source, source_size, target.

    ``sizes`` has one row per source, with its source_size. Sources by code
    point, null last, take the weights in turn and share the sum of all sizes in
    proportion to them. No target exceeds ``most`` times the source's size; what
    is above goes to the others by weight. Solved in one pass: ordered by how
    soon they fill up, the full sources are the first ones."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = (F.col("source_size") * most).cast("double")
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("level", rest / rest_weight)  # words for each unit of weight, if all before are full
    open_ = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    shared = F.max(open_).over(Window.partitionBy())  # the level is highest at the first source that stays open
    first_open = level.withColumn("shared", shared)
    target = F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit")))
    return first_open.select("source", "source_size", target.alias("target"))


def mix_schedule(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """How often and when the mix takes each document.

    ``documents`` needs doc_id, source and text; other columns are not read.
    One row per row of it: doc_id, source, size, source_size, target, copies (0
    to ``most``) and finish, the virtual finish time of the first copy (null
    without words: a null or wordless text is never taken). Documents of a null
    source are a source of their own. The order depends on the seed, doc_id and
    text only, so reruns agree; rows that repeat a doc_id follow each other, and
    rows without one are placed by their text."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    return _scheduled(rows, weights, most, seed).drop("row", "digest")


def _scheduled(rows: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    """The schedule with the number of each row and a digest of its text."""
    place = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed))
    sized = rows.select(
        "row",
        "doc_id",
        "source",
        n_words(F.col("text")).alias("size"),
        F.xxhash64("text").alias("digest"),
        place.alias("place"),
        F.shiftright(place, 48).alias("piece"),
    )
    sized = staged(sized, "sizes")
    pieces = sized.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    pieces = staged(pieces, "pieces")
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("source", "piece", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    targets = source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    starts = starts.withColumnsRenamed({"source": "s", "piece": "p"})
    targets = targets.withColumnRenamed("source", "t")
    within = Window.partitionBy("source", "piece").orderBy("place", "doc_id", "size", "digest").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.withColumn("upto", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("p")))
        .join(targets, F.col("source").eqNullSafe(F.col("t")))
        .withColumn("end", F.col("start") + F.col("upto"))
    )
    # Copy c (from 0) is half served at c * source_size + end - size / 2 words; it is taken if the target reaches that.
    served = F.floor((F.col("target") - F.col("end") + F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.least(F.greatest(served, F.lit(0)), F.lit(most))).otherwise(0)
    return queued.select(
        "row",
        "digest",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        F.when(F.col("size") > 0, F.col("end") / F.col("target")).alias("finish"),
    )


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row for each time that a
    document is taken, sorted over all partitions by virtual finish time."""
    rows = numbered(documents, "mix-input")
    plan = _scheduled(rows.select("row", "document.doc_id", "document.source", "document.text"), weights, most, seed)
    lap = F.col("source_size") / F.col("target")
    plan = staged(plan.where("copies > 0").select("row", "doc_id", "digest", "copies", "finish", lap.alias("lap")), "mix")
    copies = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    each = rows.join(plan, "row").select("document", "doc_id", "digest", "finish", "lap", copies.alias("copy"))
    return each.orderBy(F.col("finish") + F.col("copy") * F.col("lap"), "doc_id", "digest").select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the words that the mix takes of it."""
    plan = mix_schedule(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", "finish")
