"""Classes of sets that similarity links, found without comparing all pairs of a bucket.

Two sets are linked if their Jaccard similarity reaches a limit, that is, if they
differ in at most ``h`` times the sum of their sizes, h = (1 - limit) / (1 + limit).
Buckets name the pairs that may be linked. In each bucket all sets are compared
with one central set a only. Where that leaves sets of a bucket in different
classes, the marks of each set decide, the elements in which it differs from a:

* Two linked sets without a common mark are both linked with a, because their
  differences from a add up to that between them. Nothing is left to do.
* Two sets of different classes differ at least in the marks that each has alone,
  and in as many of the others as one has more of them. If no other set of the
  bucket comes close enough, a set is done.
* Sets that remain are paired by common marks, rarest first, and a pair is made only
  if the marks from there on are enough to link it. These pairs are compared.

No pair that may be linked is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.components import connected_components
from screentime.session import staged

_LITTLE = 1e-6  # for the rounding of limit times size


def shared_only(members: DataFrame) -> DataFrame:
    """The rows (bucket, b) of buckets that hold several sets."""
    return members.join(members.groupBy("bucket").agg(F.count("b").alias("size")).where("size > 1").select("bucket"), "bucket")


def _central(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's most central set with the others: the one
    that shares most buckets with most sets. Buckets with a common central set are
    one group from there on."""
    sizes = members.groupBy("bucket").agg(F.count("b").alias("size")).where("size > 1")
    filled = staged(members.join(sizes, "bucket"), "buckets")
    central = filled.join(filled.groupBy("b").agg(F.sum("size").alias("near")), "b")
    central = central.groupBy("bucket").agg(F.min(F.struct(-F.col("near"), "b"))["b"].alias("a"))
    return filled.join(central, "bucket").where("a <> b").select("a", "b").distinct()


def _side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with both sets, runs_a and runs_b."""
    own = lambda name: sets.select(F.col("row").alias(name), F.col("runs").alias(f"runs_{name}"))
    return pairs.join(own("b"), "b").join(own("a"), "a")


def _left_apart(known: DataFrame, classes: DataFrame, sets: DataFrame, h: float) -> DataFrame:
    """Pairs (a, b) of sets in different classes that may still be linked."""
    class_of = lambda name: classes.select(F.col("node").alias(name), F.col("component").alias(f"class_{name}"))
    rows = known.join(class_of("b"), "b", "left").join(class_of("a"), "a", "left")
    rows = rows.select("a", "b", F.coalesce("class_b", "b").alias("class"), F.coalesce("class_a", "a").alias("home"))
    several = rows.groupBy("a").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("a")
    marks = F.concat(F.array_except("runs_b", "runs_a"), F.array_except("runs_a", "runs_b"))
    sizes = F.size("runs_a").alias("size_a"), F.size("runs_b").alias("size")
    differing = _side_by_side(rows.join(several, "a"), sets).select("a", "b", "class", (F.col("class") == F.col("home")).alias("at_home"), *sizes, marks.alias("marks"))
    differing = differing.withColumn("n_marks", F.size("marks"))
    differing = staged(differing, "marks")
    each = differing.select("a", "b", "class", F.explode("marks").alias("mark"))
    common = each.groupBy("a", "mark").agg(F.count("b").alias("holders"), F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    common = staged(each.join(common.select("a", "mark", "holders"), ["a", "mark"]), "common-marks")

    n_marks, n_common = F.col("n_marks"), F.col("n_common")
    counted = differing.join(common.groupBy("a", "b").agg(F.count("mark").alias("n_common")), ["a", "b"])
    least = F.ceil((n_marks - h * (F.col("size") + F.col("size_a"))) / (1 + h) - _LITTLE)  # marks shared with any set it is linked with
    apart = n_marks - n_common - h * F.col("size")
    counted = staged(counted.select("a", "b", "at_home", "n_common", apart.alias("apart"), F.greatest(least, F.lit(1)).alias("least")), "counted")
    by_count = counted.groupBy("a", "n_common").agg(F.min("apart").alias("any"), F.min(F.when(~F.col("at_home"), F.col("apart"))).alias("away"))
    order = Window.partitionBy("a").orderBy("n_common")
    upto, onward = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    nearest = lambda who: F.least(F.min(F.col(who) - n_common).over(upto) + n_common, F.min(F.col(who) + n_common).over(onward) - n_common)
    by_count = by_count.select("a", "n_common", nearest("any").alias("any"), nearest("away").alias("away"))
    other = F.when(F.col("at_home"), F.col("away")).otherwise(F.col("any"))  # sets at home are in one class
    alive = counted.join(by_count, ["a", "n_common"]).where(F.col("apart") + other <= _LITTLE)

    rarest = F.row_number().over(Window.partitionBy("a", "b").orderBy("holders", "mark"))
    rows = common.join(alive.select("a", "b", "n_common", "apart", "least"), ["a", "b"]).withColumn("place", rarest).where("place <= n_common - least + 1")
    later = F.col("n_common") - F.col("place") + 1  # common marks from this one on
    rows = staged(rows.select("a", "mark", F.col("b").alias("x"), "class", later.alias("later"), (F.col("apart") + n_common).alias("needs")), "sets-apart")
    others = rows.select("a", "mark", *(F.col(c).alias(f"{c}_y") for c in ("x", "class", "later", "needs")))
    enough = F.col("needs") + F.col("needs_y") <= 2 * F.least("later", "later_y") + _LITTLE
    pairs = rows.join(others, ["a", "mark"]).where((F.col("x") < F.col("x_y")) & (F.col("class") != F.col("class_y")) & enough)
    return pairs.select(F.col("x").alias("a"), F.col("x_y").alias("b")).distinct()


def linked_classes(members: DataFrame, sets: DataFrame, similarity: float, pairs: DataFrame | None = None) -> DataFrame:
    """node and component (its smallest node) for each set that is linked.

    ``members`` has bucket and b, the number of a set; only sets of a common
    bucket, and those of ``pairs`` (a, b), are linked. ``sets`` has row (that number) and runs, an array of
    different elements. Sets without elements are linked with nothing."""
    h = (1 - similarity) / (1 + similarity)

    def compared(pairs: DataFrame, sets: DataFrame = sets) -> DataFrame:
        shared: Column = F.size(F.array_intersect("runs_a", "runs_b"))
        enough = shared >= similarity * (F.size("runs_a") + F.size("runs_b") - shared) - _LITTLE
        return _side_by_side(pairs, sets).select(*pairs.columns, ((shared > 0) & enough).alias("linked"))

    first = _central(members).withColumn("central", F.lit(True))
    if pairs is not None:
        first = first.unionByName(pairs.select("a", "b", F.lit(False).alias("central")))
    known = staged(compared(staged(first, "bucket-pairs")), "compared")
    links = known.where("linked").select("a", "b")
    classes = staged(connected_components(links, "a", "b"), "classes")
    apart = staged(_left_apart(known.where("central"), classes, sets, h), "pairs-apart")
    few = sets.join(apart.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row", "left_semi")
    more = staged(compared(apart, few).where("linked").select("a", "b"), "links-apart")
    return classes if more.isEmpty() else staged(connected_components(links.unionByName(more), "a", "b"), "classes")
