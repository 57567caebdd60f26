"""The screen-time fact against the literal grid-join statement on random
small frame logs (made up by the test), odd rows included."""

from __future__ import annotations

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from screentime.operators.blocks import fact_ctes, screen_time_fact
from screentime.operators.sql import with_ctes
from screentime.sources.tables import FRAME_LOG
from tests.compare import assert_same_rows, rows_of

LABELS = ["US0100-ann", "US0101-bo-b", "unknown", "host", "-", "noid", "xhost", "US0102-mö"]

frame = st.tuples(
    st.sampled_from(["us1", "us2", "US1", "frames/us1"]),
    st.integers(1, 3),
    st.integers(0, 40),
    st.one_of(st.none(), st.lists(st.sampled_from(LABELS), max_size=4)),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(frame, min_size=1, max_size=40), st.sampled_from([2, 5, 7]))
def test_fact_matches_grid_join(spark, frames, block_size):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (f"{season}E{episode:02d}_{second:05d}.png", faces, t0 + dt.timedelta(minutes=k))
        for k, (season, episode, second, faces) in enumerate(frames)
    ]
    got = screen_time_fact(spark.createDataFrame(rows, FRAME_LOG), block_size)
    table = pa.table(
        {
            "file": [r[0] for r in rows],
            "faces": pa.array([r[1] for r in rows], type=pa.list_(pa.string())),
            "landed_at": [r[2] for r in rows],
        }
    )
    con = duckdb.connect()
    con.register("frame_log", table)
    sql = with_ctes("SELECT version_season, castaway_id, episode, screen_time FROM fact", *fact_ctes("frame_log", block_size))
    want = con.sql(sql).df()
    assert_same_rows(rows_of(got.toPandas()), rows_of(want), label=f"block {block_size}")
