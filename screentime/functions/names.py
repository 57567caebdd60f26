"""Parsing of frame file names such as ``us97E03_00125.png``.

A name carries the season (leading lower-case letters and digits), the episode
(the digits after the first digit followed by ``E``) and the second of the
frame (the first digits after an underscore). A part that is missing, or a
number too large for a 32-bit integer, parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three name parts (Java regular expressions).
SEASON_PATTERN = r"^[a-z]+[0-9]+"
EPISODE_PATTERN = r"(?<=[0-9]E)[0-9]+"
SECOND_PATTERN = r"(?<=_)[0-9]+"


def _extract(file: Column, pattern: str) -> Column:
    return F.regexp_substr(file, F.lit(pattern))


def season_of(file: Column) -> Column:
    """Upper-cased season code, e.g. ``US97``; NULL when the name has none."""
    return F.upper(_extract(file, SEASON_PATTERN))


def episode_of(file: Column) -> Column:
    """Episode number as an int; NULL when missing or out of range."""
    return _extract(file, EPISODE_PATTERN).try_cast("int")


def second_of(file: Column) -> Column:
    """Second of the frame within its episode; NULL when missing or out of range."""
    return _extract(file, SECOND_PATTERN).try_cast("int")


def name_problem(season: Column, episode: Column, second: Column) -> Column:
    """First missing part of a parsed name, or NULL when the name parses."""
    return (
        F.when(season.isNull(), F.lit("no_season"))
        .when(episode.isNull(), F.lit("no_episode"))
        .when(second.isNull(), F.lit("no_second"))
    )
