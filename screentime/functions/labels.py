"""The label rule: which person id a face label names.

A label is ``unknown``, ``host`` or ``<castaway_id>-<short name>``. The id is
found by one regular expression, searched leftmost-first with its alternatives
tried in order: a label starting with ``unknown`` or ``host`` gives that word;
otherwise the text before the last hyphen (possibly empty); otherwise the first
``unknown`` or ``host`` inside the label; otherwise no id (NULL). The rule is
case-sensitive and keeps non-ASCII text as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Face label to person id: the special words, else everything before the last hyphen.
LABEL_PATTERN = r"(unknown)|(host)|.*(?=\-)"


def label_id(label: Column) -> Column:
    """Person id of one label.

    Written with string functions rather than the pattern: the result is the
    same (the pattern's leftmost-first search gives exactly these cases) and
    it costs a few comparisons per label instead of two regular-expression
    scans. The text before the last hyphen may be empty (the label ``-``).
    """
    after_last_hyphen = F.substring_index(label, "-", -1)
    before_last_hyphen = F.substring(label, F.lit(1), F.length(label) - F.length(after_last_hyphen) - 1)
    at_unknown = F.instr(label, "unknown")
    at_host = F.instr(label, "host")
    first_special = F.when(
        (at_unknown > 0) & ((at_host == 0) | (at_unknown < at_host)), F.lit("unknown")
    ).when(at_host > 0, F.lit("host"))
    return (
        F.when(label.startswith("unknown"), F.lit("unknown"))
        .when(label.startswith("host"), F.lit("host"))
        .when(F.instr(label, "-") > 0, before_last_hyphen)
        .otherwise(first_special)
    )


def label_id_by_pattern(label: Column) -> Column:
    """The same rule evaluated with :data:`LABEL_PATTERN` (used to check
    :func:`label_id`). ``regexp_extract`` returns the empty string both for
    "no match" and for an empty match, so the ``rlike`` test tells them apart."""
    return F.when(label.rlike(LABEL_PATTERN), F.regexp_extract(label, LABEL_PATTERN, 0))


def label_ids(faces: Column) -> Column:
    """Ids of a list of labels, in order, NULL where a label names nobody.

    An empty list stays empty and a NULL list stays NULL.
    """
    return F.transform(faces, label_id)
