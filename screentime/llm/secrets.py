"""Secrets in texts, with credentials linked from their parts.

Strong patterns count wherever they stand. Weak candidates (a short assigned
value, a bare key-like string) count only if a part that completes them, an
account identifier or an endpoint, stands within ``SCOPE`` characters. What lies
inside such a part, like a long name in a web address, is no secret. The parts are
linked by an interval join: both sides are cut into cells of that length, so
a text full of parts never compares all of them.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentime.session import numbered, staged

#: Characters between a weak secret and the part that completes it.
SCOPE = 200

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""

#: Kind, pattern, the group whose length counts, and its least length. Kinds sort in this order.
STRONG = (
    ("assign", rf"(?i:(password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WEAK = (
    ("short", rf"(?i:\b(?:password|passwd|pwd|secret|pass)){_VALUE}[A-Za-z0-9+/_.=!@#$%^&*-]{{4,}}", 0, 4),
    ("key", r"\b[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
)
PARTS = (
    ("id", r"\bAKIA[A-Z0-9]{12,}", 0, 16),
    ("account", rf"(?i:\b(?:user|username|login|account|client_?id|access_?key_?id)){_VALUE}[A-Za-z0-9._@+-]{{3,}}", 0, 3),
    ("endpoint", r"\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20\"'<>]+", 0, 8),
)
LINKED = "linked"

#: What every match of some kinds contains, in patterns that are read fast; most texts have none of it.
_ASSIGNMENT = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=!@#$%^&*-]{3}"""
_LONG_RUN = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32}"


def _signs(text: Column) -> dict[str, Column]:
    """For each kind, whether a match is possible."""
    assignment, long_run = text.rlike(_ASSIGNMENT), text.rlike(_LONG_RUN)
    account_id, address = text.contains("AKIA"), text.contains("://")
    kinds = {"assign": assignment, "access": account_id, "hex": long_run, "short": assignment, "key": long_run}
    return kinds | {"id": account_id, "account": assignment, "endpoint": address}


def _pieces(text: Column, pattern: str, group: int, possible: Column) -> Column:
    """For each match, left to right: characters between it and the one before,
    its own length, and the length of the group. Null without a match."""
    gaps = F.transform(F.split(text, pattern), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    groups = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else matches
    zipped = F.arrays_zip(gaps.alias("gap"), matches.alias("length"), groups.alias("value"))
    return F.when(possible & text.rlike(pattern), F.slice(zipped, 1, F.size(matches)))


def secret_spans(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' ids, and all spans of secrets in them.

    First frame: row (a number) and doc_id, for each row of ``documents``
    (doc_id, text). Second: row, kind, rank (of the kind), start and end (in
    characters, end exclusive). A null text is empty."""
    kinds = (*STRONG, *WEAK, *PARTS)
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.struct(*(sign.alias(kind) for kind, sign in _signs(F.col("text")).items())).alias("possible"))
    found = F.array(
        *(
            F.struct(
                F.lit(k).alias("rank"),
                F.lit(least).alias("least"),
                _pieces(F.col("text"), pattern, group, F.col(f"possible.{kind}")).alias("pieces"),
            )
            for k, (kind, pattern, group, least) in enumerate(kinds)
        )
    )
    rows = texts.select("doc_id", "row", F.filter(found, lambda x: x["pieces"].isNotNull()).alias("found"))
    rows = staged(rows, "secret-pieces")
    pieces = rows.select("row", F.inline("found")).select("row", "rank", "least", F.posexplode("pieces").alias("place", "piece"))
    upto = F.sum(F.col("piece.gap") + F.col("piece.length")).over(Window.partitionBy("row", "rank").orderBy("place"))
    spans = pieces.select("row", "rank", "least", "piece.value", (upto - F.col("piece.length")).cast("int").alias("start"), upto.cast("int").alias("end"))
    spans = staged(spans.where("value >= least").select("row", "rank", "start", "end"), "secret-parts")

    name = F.element_at(F.array(*(F.lit(k) for k, *_ in STRONG)), F.col("rank") + 1)
    strong = spans.where(F.col("rank") < len(STRONG)).select("row", name.alias("kind"), "rank", "start", "end")
    cell = lambda c: F.floor(c / SCOPE)
    weak = spans.where(F.col("rank").between(len(STRONG), len(STRONG) + len(WEAK) - 1))
    parts = spans.where(F.col("rank") >= len(STRONG) + len(WEAK)).select(
        "row",
        F.col("start").alias("part_start"),
        F.col("end").alias("part_end"),
        F.explode(F.sequence(cell(F.col("start")) - 1, cell(F.col("end")) + 1)).alias("cell"),
    )
    near = (F.col("part_start") <= F.col("end") + SCOPE) & (F.col("start") <= F.col("part_end") + SCOPE)
    inside = (F.col("part_start") < F.col("end")) & (F.col("start") < F.col("part_end"))
    ends = F.explode(F.array_distinct(F.array(cell(F.col("start")), cell(F.col("end")))))
    pairs = weak.select("row", "start", "end", ends.alias("cell")).join(parts, ["row", "cell"])
    linked = pairs.groupBy("row", "start", "end").agg(F.max(near).alias("near"), F.max(inside).alias("inside")).where("near and not inside")
    linked = linked.select("row", F.lit(LINKED).alias("kind"), F.lit(len(STRONG)).alias("rank"), "start", "end")
    return rows.select("row", "doc_id"), strong.unionByName(linked)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents, with all their columns, where each secret in the text is
    replaced by a mark. Each row is cut by its own secrets, also if its doc_id is
    null or repeated. A column n_chars, if any, follows the new text."""
    texts = numbered(documents, "secrets-input")
    rows, spans = secret_spans(texts.select(F.col("row").alias("doc_id"), "document.text"))
    named = rows.join(spans, "row").select(F.col("doc_id").alias("row"), "start", "end").distinct()
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    cuts = named.withColumn("before", F.coalesce(before, F.lit(0))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "before"))).alias("cuts")
    )
    joined = texts.join(staged(cuts, "secret-cuts"), "row", "left")
    text, all_cuts = F.col("document.text"), F.col("cuts")
    kept = F.transform(
        all_cuts,
        lambda c: F.when(c["start"] >= c["before"], F.concat(F.substring(text, c["before"] + 1, c["start"] - c["before"]), F.lit(mark))).otherwise(""),
    )
    rest = F.substring(text, F.array_max(F.transform(all_cuts, lambda c: c["end"])) + 1, F.length(text))
    clean = F.when(all_cuts.isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    columns = {"text": clean} | ({"n_chars": F.length(clean).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return joined.select(*(columns[c].alias(c) if c in columns else F.col("document")[c].alias(c) for c in documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the folder: counts of the strong kinds, a
    digest of their spans, and all spans (kind:start:end)."""
    rows, spans = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    by_row = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    strong = F.filter("spans", lambda s: s["kind"] != LINKED)
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("bigint").alias(f"n_{kind}")
    joined = rows.join(by_row, "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)))
    return joined.select(
        "doc_id", *(count(kind) for kind, *_ in STRONG), F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
