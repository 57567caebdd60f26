"""Column expressions shared by the jobs: name parsing, the label rule, text
helpers and null-aware aggregates. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from screentime.functions.aggregates import strict_sum
from screentime.functions.labels import LABEL_PATTERN, label_id, label_id_by_pattern, label_ids
from screentime.functions.names import (
    EPISODE_PATTERN,
    SEASON_PATTERN,
    SECOND_PATTERN,
    episode_of,
    name_problem,
    second_of,
    season_of,
)
from screentime.functions.text import na_text, title_case

__all__ = [
    "EPISODE_PATTERN",
    "LABEL_PATTERN",
    "SEASON_PATTERN",
    "SECOND_PATTERN",
    "episode_of",
    "label_id",
    "label_id_by_pattern",
    "label_ids",
    "na_text",
    "name_problem",
    "second_of",
    "season_of",
    "strict_sum",
    "title_case",
]
