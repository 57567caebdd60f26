"""Text helpers for report labels and manifests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(text: Column) -> Column:
    """Upper-case each letter that starts the text or follows a character that
    is neither a letter nor a digit; lower-case every other letter.

    ``US9601-ka`` becomes ``Us9601-Ka`` (Spark's ``initcap`` only looks at
    spaces). The text is cut into runs of letters/digits and runs of other
    characters; each run keeps its first character upper-cased and the rest
    lower-cased, which leaves separators unchanged.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    cased = F.transform(
        tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def na_text(value: Column) -> Column:
    """A value as text, with a missing value written as ``NA``."""
    return F.coalesce(value.cast("string"), F.lit("NA"))
