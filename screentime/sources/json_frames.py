"""Frame logs stored as JSON documents.

Two layouts are read, each with a fixed schema (never inferred):

* ``records``: a document is an array of ``{"file": ..., "faces": [...]}``;
* ``columns``: a document is one object of two parallel arrays,
  ``{"file": [...], "faces": [[...], ...]}``, turned into rows by zipping the
  arrays.

A multi-line JSON document cannot be split, so each file is one task: land
many moderate files rather than one large one. Records whose fields have the
wrong type are not dropped silently: the reader keeps the raw text in
``_corrupt_record`` and :func:`split_corrupt` moves them, with records that
carry no file name, to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

RECORDS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("faces", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

COLUMNS = T.StructType(
    [
        T.StructField("file", T.ArrayType(T.StringType())),
        T.StructField("faces", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def _reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", True)
    )


def _is_bad_document() -> Column:
    """A columns-layout document that failed to parse, has no file list, or has
    face lists for more or fewer frames than it has files."""
    uneven = F.col("faces").isNotNull() & (F.size("faces") != F.size("file"))
    return F.col(CORRUPT).isNotNull() | F.col("file").isNull() | F.coalesce(uneven, F.lit(False))


def read_frame_json(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Rows ``file, faces, _corrupt_record`` of the JSON frame documents under
    ``path`` in the given layout ('records' or 'columns')."""
    if layout == "records":
        return _reader(spark, RECORDS).json(path)
    if layout == "columns":
        docs = _reader(spark, COLUMNS).json(path)
        good = docs.where(~_is_bad_document()).select(
            F.inline(F.arrays_zip(F.col("file").alias("file"), _lists(F.col("faces"), F.size("file")).alias("faces"))),
            F.lit(None).cast("string").alias(CORRUPT),
        )
        # A document that failed to parse keeps only its raw text.
        bad = docs.where(_is_bad_document()).select(
            F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("array<string>").alias("faces"),
            F.coalesce(F.col(CORRUPT), F.to_json(F.struct("file", "faces"))).alias(CORRUPT),
        )
        return good.unionByName(bad)
    raise ValueError(f"unknown layout {layout!r}; expected 'records' or 'columns'")


def _lists(faces: Column, n_files: Column) -> Column:
    """A document's face lists; a missing one has a null for each file."""
    return F.coalesce(faces, F.array_repeat(F.lit(None), n_files))


def read_frame_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a folder whose documents are of either layout: document, file,
    faces, record and reason.

    The first character tells the layout. Rows with a reason can't be used, and
    ``record`` then holds their text: documents that don't parse, or whose lists
    differ in length, are set aside whole; records without a file name, or with
    faces that aren't a list, one by one."""
    docs = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Face lists stay text at first, so that a wrong one is told from a missing one.
    records = F.from_json("value", "array<struct<file: string, faces: string>>")
    columns = F.from_json("value", "struct<file: array<string>, faces: string>")
    docs = docs.select(F.col("_metadata.file_path").alias("document"), "value", F.regexp_extract("value", r"\S", 0).alias("sign"))
    docs = docs.select("document", "value", F.when(F.col("sign") == "[", records).alias("records"), F.when(F.col("sign") == "{", columns).alias("columns"))
    given = F.from_json("columns.faces", "array<string>")
    lists = F.when(F.col("columns.faces").isNull(), _lists(given, F.size("columns.file"))).otherwise(given)
    even = F.size(lists) == F.size("columns.file")
    zipped = F.arrays_zip(F.col("columns.file").alias("file"), lists.alias("faces"))
    # A document's text goes into a row of its own, not beside each of its frames.
    part = lambda file, faces, whole: F.struct(file.alias("file"), faces.alias("faces"), whole.alias("whole"))
    missing = F.lit(None).cast("string")
    rows = F.transform(F.coalesce("records", F.when(even, zipped)), lambda r: part(r["file"], r["faces"], missing))
    each = docs.select("document", F.explode(F.coalesce(rows, F.array(part(missing, missing, F.col("value"))))).alias("row"))
    each = each.select("document", "row", F.from_json("row.faces", "array<string>").alias("faces"))
    reason = (
        F.when(F.col("row.whole").isNotNull(), "document")
        .when(F.col("row.file").isNull(), "no file")
        .when(F.col("row.faces").isNotNull() & F.col("faces").isNull(), "faces")
    )
    record = F.when(reason.isNotNull(), F.coalesce("row.whole", F.to_json("row")))
    return each.select("document", "row.file", "faces", record.alias("record"), reason.alias("reason"))


def _is_bad() -> Column:
    """A record with a field of the wrong type, or without a file name.

    The JSON parser checks only the fields a query reads, so the test reads
    every field: the size of the face list is never negative, but asking for
    it makes the parser check that the field is a list of strings."""
    return F.col(CORRUPT).isNotNull() | F.col("file").isNull() | (F.coalesce(F.size("faces"), F.lit(0)) < 0)


def split_corrupt(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows ``file, faces``, quarantined raw text ``_corrupt_record``).

    A record is quarantined when a field has the wrong type or the file name
    is missing; a missing or null face list is a valid (empty) frame."""
    is_bad = _is_bad()
    good = rows.where(~is_bad).select("file", "faces")
    bad = rows.where(is_bad).select(
        F.coalesce(F.col(CORRUPT), F.to_json(F.struct("file", "faces"))).alias(CORRUPT)
    )
    return good, bad


def frame_json_scan(spark: SparkSession, paths: dict[str, str], quarantine_path: str | None = None) -> DataFrame:
    """Read each layout's folder (``{'records': path, 'columns': path}``) and
    stack the good rows tagged with their layout. When ``quarantine_path`` is
    given, the rejected records (raw text, tagged with their layout) are
    written there first."""
    out = None
    rejected = None
    for layout, path in paths.items():
        good, bad = split_corrupt(read_frame_json(spark, path, layout))
        rows = good.select(F.lit(layout).alias("layout"), "file", "faces")
        bad = bad.select(F.lit(layout).alias("layout"), CORRUPT)
        out = rows if out is None else out.unionByName(rows)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    if quarantine_path is not None and rejected is not None:
        rejected.write.mode("overwrite").parquet(quarantine_path)
    return out
