"""Jobs whose result plain SQL cannot state exactly: checked against a
brute-force computation, an exact relation to another job, or a bound."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from screentime.operators import approx, blocks, coappearance, model
from screentime.operators.frames import distinct_frames
from screentime.plans import jobs
from screentime.sources import read_castaways, read_confessionals, read_frame_log
from screentime.sources.tables import FRAME_LOG
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def _rank_by_power_iteration(edges: list[tuple[str, str, float]], damping=0.85, rounds=2000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: k for k, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, s in edges:
        w[index[a], index[b]] += s
        w[index[b], index[a]] += s
    moves = w / w.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(rounds):
        r = (1 - damping) / len(nodes) + damping * moves @ r
    return dict(zip(nodes, r))


def test_co_appearance_rank_matches_power_iteration(spark, folder):
    pairs = coappearance.co_appearance_pairs(distinct_frames(read_frame_log(spark, folder)))
    by_season = defaultdict(list)
    for r in pairs.collect():
        by_season[r["version_season"]].append((r["id_a"], r["id_b"], float(r["shared_seconds"])))
    got = {(r["version_season"], r["castaway_id"]): r["rank"] for r in coappearance.co_appearance_rank(pairs).collect()}
    want = {}
    for season, edges in by_season.items():
        for node, value in _rank_by_power_iteration(edges).items():
            want[(season, node)] = value
    assert set(got) == set(want)
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-4), key
    sums = defaultdict(float)
    for (season, _), value in got.items():
        sums[season] += value
    assert all(math.isclose(s, 1.0, rel_tol=1e-6) for s in sums.values())


def test_approx_distinct_faces_within_five_percent(spark, folder):
    got = {r["version_season"]: r for r in jobs.approx_distinct_faces(spark, folder).collect()}
    con = duck_for(folder)
    from screentime.operators.frames import parsed_frames_sql
    from screentime.operators.sql import with_ctes

    exact = con.sql(
        with_ctes(
            """
SELECT f.version_season, count(*) AS n_frames,
       (SELECT count(DISTINCT l) FROM (SELECT unnest(g.faces) AS l FROM frames g
                                       WHERE g.version_season = f.version_season)) AS labels
FROM frames f GROUP BY ALL
""",
            parsed_frames_sql(),
        )
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for season, n_frames, labels in exact:
        assert got[season]["n_frames"] == n_frames
        assert abs(got[season]["approx_labels"] - labels) <= 0.05 * labels


def test_approx_quantiles_rank_bound(spark, folder):
    fact = blocks.screen_time_fact(read_frame_log(spark, folder))
    values = defaultdict(list)
    for r in fact.collect():
        values[r["version_season"]].append(r["screen_time"])
    for r in approx.approx_screen_time_quantiles(fact).collect():
        v = sorted(values[r["version_season"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [k + 1 for k, x in enumerate(v) if x == got]
            assert ranks, (q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sampled_estimate_with_whole_sample_is_exact(spark, folder):
    log = read_frame_log(spark, folder)
    est = approx.sampled_screen_estimate(log, 1.0)
    truth = (
        blocks.screen_time_fact(log)
        .groupBy("version_season", "castaway_id")
        .agg(F.sum("screen_time").alias("truth"))
    )
    joined = est.join(truth, ["version_season", "castaway_id"], "full")
    assert joined.where(F.col("est_screen_time").isNull() | F.col("truth").isNull()).count() == 0
    assert joined.where(F.col("est_screen_time") != F.col("truth")).count() == 0
    assert joined.where(F.col("n_episodes") != F.col("n_sampled_episodes")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_sampled_estimate_counts_only_episodes_with_an_interval(spark, seed):
    # Made-up rows: one usable episode among nine of a single frame.
    rows = [(f"us50E{e:02d}_00005.png", ["US5000-a"], None) for e in range(1, 11)] + [("us50E04_00010.png", ["US5000-a"], None)]
    log = spark.createDataFrame(rows, FRAME_LOG)
    (truth,) = blocks.screen_time_fact(log).collect()
    (got,) = approx.sampled_screen_estimate(log, 0.1, seed).collect()
    assert (got.n_episodes, got.n_sampled_episodes, got.est_screen_time) == (1, 1, truth.screen_time)


def test_sampled_estimate_is_unbiased_over_seeds(spark, data_root):
    log = read_frame_log(spark, str(data_root / "sf0.01"))
    truth = {r[0]: r[1] for r in blocks.screen_time_fact(log).groupBy("version_season").agg(F.sum("screen_time")).collect()}
    totals = defaultdict(list)
    for seed in range(12):
        est = approx.sampled_screen_estimate(log, 0.5, seed)
        got = {r[0]: r[1] for r in est.groupBy("version_season").agg(F.sum("est_screen_time")).collect()}
        for season in truth:
            totals[season].append(got.get(season, 0.0))
    overall = sum(float(np.mean(v)) for v in totals.values())
    assert abs(overall - sum(truth.values())) <= 0.1 * sum(truth.values())


def test_exit_model_beats_mean_on_training_rows(spark, data_root):
    folder = str(data_root / "sf0.01")
    log = read_frame_log(spark, folder)
    scored = model.exit_episode_model(
        blocks.screen_time_fact(log), read_confessionals(spark, folder), read_castaways(spark, folder)
    )
    errors = {r["split"]: r for r in model.model_error(scored).collect()}
    assert "train" in errors
    assert errors["train"]["rmse"] <= errors["train"]["baseline_rmse"] + 1e-9
    assert scored.where(F.col("predicted_exit").isNull()).count() == 0


def test_cast_presence_on_hand_built_rows(spark):
    from screentime.operators.analytics import cast_presence_by_episode
    from screentime.sources.tables import CASTAWAYS, FACT

    # Made-up rows: A has two cast rows (exits 2 and 1), D has no exit, C is
    # seen after leaving, 'unknown' is not cast, episode 4 is unusable.
    fact = spark.createDataFrame(
        [("US1", "A", 1, 10), ("US1", "B", 1, 5), ("US1", "A", 2, 5), ("US1", "C", 2, 5), ("US1", "unknown", 2, 5)],
        FACT,
    )
    cast = spark.createDataFrame(
        [
            ("A", "US", 1, "US1", "a", "A A", 2),
            ("A", "US", 1, "US1", "a", "A A", 1),
            ("B", "US", 1, "US1", "b", "B B", 1),
            ("C", "US", 1, "US1", "c", "C C", 1),
            ("D", "US", 1, "US1", "d", "D D", None),
        ],
        CASTAWAYS,
    )
    intervals = spark.createDataFrame(
        [("US1", 1, "ok"), ("US1", 2, "ok"), ("US1", 3, "ok"), ("US1", 4, "repeated_second")],
        "version_season string, episode int, status string",
    )
    got = {(r["episode"], r["n_in_game"], r["n_seen"], r["presence_rate"]) for r in
           cast_presence_by_episode(fact, cast, intervals).collect()}
    assert got == {(1, 3, 2, 2 / 3), (2, 1, 1, 1.0), (3, 0, 0, None)}


def test_components_settle_on_a_long_chain(spark):
    # Made-up pairs: a chain E-D-C-B-A needs several rounds of label
    # propagation; a weak edge (under 60 s) must not link F to the chain.
    rows = [
        ("US1", "D", "E", 60, 1, 1),
        ("US1", "C", "D", 90, 1, 1),
        ("US1", "B", "C", 60, 1, 1),
        ("US1", "A", "B", 61, 1, 1),
        ("US1", "E", "F", 59, 1, 1),
        ("US2", "A", "Z", 100, 1, 1),
    ]
    pairs = spark.createDataFrame(
        rows, "version_season string, id_a string, id_b string, shared_seconds bigint, n_frames bigint, n_episodes bigint"
    )
    got = {tuple(r) for r in coappearance.co_appearance_components(pairs, 60).collect()}
    assert got == {
        ("US1", "A", "A", 5),
        ("US1", "B", "A", 5),
        ("US1", "C", "A", 5),
        ("US1", "D", "A", 5),
        ("US1", "E", "A", 5),
        ("US2", "A", "A", 2),
        ("US2", "Z", "A", 2),
    }
