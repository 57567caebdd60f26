"""Readers of the raw and saved tables, with fixed schemas."""

from screentime.sources.tables import (
    CASTAWAYS,
    CONFESSIONALS,
    FACT,
    FACT_HISTORY,
    FRAME_LOG,
    MATCH_SCORES,
    read_castaways,
    read_confessionals,
    read_fact_history,
    read_frame_log,
    read_match_scores,
    read_table,
)

__all__ = [
    "CASTAWAYS",
    "CONFESSIONALS",
    "FACT",
    "FACT_HISTORY",
    "FRAME_LOG",
    "MATCH_SCORES",
    "read_castaways",
    "read_confessionals",
    "read_fact_history",
    "read_frame_log",
    "read_match_scores",
    "read_table",
]
