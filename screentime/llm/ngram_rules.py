"""Quality rules, and a hashed n-gram likelihood ratio for what they miss.

The rules count characters, symbols, repeated lines and repeated passages. Then
each text is compared with two multinomial models of hashed word n-grams (Xie
and others, "Data Selection for Language Models via Importance Resampling",
2023): one of a trusted target, one of the whole raw corpus. The mean log ratio
of a text's n-grams doesn't depend on its length; a fixed threshold decides.

Only built-in functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.session import staged

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a passage that counts as repeated.
PASSAGE = 5
#: Least number of buckets of hashed n-grams, the size of both models.
LEAST_BUCKETS = 1 << 14
#: Buckets for the cube root of the corpus's characters: 60,000 at 100 MB, 6 million at 100 TB.
BUCKETS_BY_ROOT = 128
#: Most buckets that are broadcast, at about 32 bytes each; larger models are joined as Spark sees fit.
BROADCAST_BUCKETS = 1 << 23
#: Least mean log ratio of a kept text: its n-grams are on average not 22% rarer in the target than in the corpus.
LEAST_RATIO = -0.25


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside a run of PASSAGE words that the text has twice or more.

    Where all runs differ there are none; else runs are sorted by hash, which
    puts equal ones side by side."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - PASSAGE), lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(PASSAGE))))
    return F.when(F.size(words) > PASSAGE, _with(hashes, _in_repeated_runs)).otherwise(0)


def _in_repeated_runs(hashes: Column) -> Column:
    runs = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k")))
    hash_at = lambda ordered, k: F.get(ordered, k)["h"]
    repeated = lambda ordered: F.transform(
        ordered, lambda run, k: F.when((run["h"] == hash_at(ordered, k + 1)) | ((k > 0) & (run["h"] == hash_at(ordered, F.greatest(k - 1, F.lit(0))))), run["k"])
    )
    begins = F.sort_array(F.array_compact(_with(F.sort_array(runs), repeated)))
    steps = lambda at: F.transform(at, lambda x, k: F.least(F.lit(PASSAGE), F.coalesce(F.get(at, k + 1) - x, F.lit(PASSAGE))))
    total = _with(begins, lambda at: F.aggregate(steps(at), F.lit(0), lambda n, x: n + x))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)


def rule_counts(text: Column) -> dict[str, Column]:
    """Counts of a text (null: empty) by name."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACE)) > 0)
    return {
        "counts": _with(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).cast("bigint").alias("n_repeat_words"))),
        "word_chars": F.length(_without(text, SPACE)).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("bigint"),
        "n_dup_lines": _with(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")),
    }


def _tokens(text: Column) -> Column:
    """The text's words and runs of marks, each with the one after it."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    return _with(tokens, lambda t: F.arrays_zip(t.alias("token"), F.slice(t, 2, F.greatest(F.size(t), F.lit(1))).alias("following")))


def n_buckets(documents: DataFrame) -> int:
    """Buckets for the n-grams of ``documents`` (text).

    They grow with the corpus, but slower: a larger corpus is told apart more
    finely, and still has more n-grams in each bucket, so that the ratios get
    no noisier and one threshold serves all sizes."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(LEAST_BUCKETS, round(BUCKETS_BY_ROOT * characters ** (1 / 3)))


def _ngrams(texts: DataFrame, buckets: int) -> DataFrame:
    """A row for each token and each pair of tokens in ``tokens``, with its
    bucket; a text without any keeps one row. What is needed of a text must be
    computed before, as explode() copies the other columns to each row."""
    others = [c for c in texts.columns if c != "tokens"]
    each = texts.select(*others, F.explode_outer("tokens").alias("t")).select(*others, F.col("t.token").alias("one"), F.col("t.following").alias("two"))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return each.select(*others, F.explode(F.array(bucket("one"), bucket("one", "two"))).alias("bucket"), F.col("one").isNotNull().alias("any"))


def log_ratios(documents: DataFrame, trusted: Column, buckets: int) -> DataFrame:
    """The log ratio of each bucket between the trusted rows and all rows of
    ``documents`` (text): bucket and log_ratio, a row for each bucket. Counts start at 1/2."""
    tokens = documents.select(F.coalesce(trusted, F.lit(False)).alias("trusted"), _tokens(F.col("text")).alias("tokens"))
    grams = _ngrams(tokens, buckets).where("any")
    counts = grams.groupBy("bucket").agg(F.count("bucket").alias("raw"), F.count_if("trusted").alias("target"))
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)) + F.lit(0.5) for c in ("raw", "target")}
    counted = every.select("bucket", n["target"].alias("target"), n["raw"].alias("raw"))
    overall = counted.agg(F.log(F.sum("target") / F.sum("raw"))).scalar()
    return staged(counted.select("bucket", (F.log(F.col("target") / F.col("raw")) - overall).alias("log_ratio")), "log-ratios")


def is_plain(text: Column) -> Column:
    """The target that is trusted without labels: prose of 50 words or more with
    no symbols or exclamation marks and mostly lower-case letters."""
    marks = F.length(text) - F.length(_without(text, SYMBOLS + "!{}[]=_~^@\\"))
    upper = F.length(text) - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (F.length(text) >= 250) & (marks == 0) & (upper * 10 <= F.length(text))


def quality_rules(documents: DataFrame, trusted: Column | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Rule counts, mean log ratio and verdict, for each row of ``documents``.

    Reads doc_id and text (null: empty) and what ``trusted`` reads. A text fails
    the rules with under 10 words or more than a fifth of them repeated. Without
    n-grams the ratio is 0. Without trusted rows all ratios are near 0."""
    buckets = n_buckets(documents)
    ratios = log_ratios(documents, is_plain(F.col("text")) if trusted is None else trusted, buckets)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counted = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        *(column.alias(name) for name, column in rule_counts(F.col("text")).items()),
        _tokens(F.col("text")).alias("tokens"),
    )
    counted = counted.select("row", "doc_id", "counts.n_words", *names[1:4], "counts.n_repeat_words", "tokens")
    each = _ngrams(counted, buckets).join(F.broadcast(ratios) if buckets <= BROADCAST_BUCKETS else ratios, "bucket", "left")
    ratio = F.coalesce(F.avg(F.when(F.col("any"), F.col("log_ratio"))), F.lit(0.0)).alias("ratio")
    flat = each.groupBy("row", "doc_id", *names).agg(ratio).drop("row")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return flat.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules on every document of the folder."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
