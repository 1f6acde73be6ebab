"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice, permutations

import numpy as np
import pytest

from forgetide.models import anomalies, bots, clusters, forecast, recommendations
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.windows import window_activity
from forgetide.plans import predictions
from forgetide.plans.common_sql import VALID_FIRST_ARRIVALS_CTE
from forgetide.schemas import (
    CREATE,
    FORK,
    LONG,
    MAIN_TYPES,
    PUSH,
    STRING,
    TIMESTAMP_NTZ,
    WATCH,
    make_schema,
)
from tests.support import (
    create_activity_df,
    query_duckdb,
    at,
    make_event,
    create_df,
    create_messages_df,
    collect_sorted_rows,
    window,
)

EVENT_SCHEMA = make_schema(
    actor_login=STRING, repo_name=STRING, type=STRING, created_time=TIMESTAMP_NTZ
)
LINK_SCHEMA = make_schema(actor_login=STRING, repo_id=LONG, first_seen=TIMESTAMP_NTZ)


def area_under_curve(rows):
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.is_bot == label])
        for label in (True, False)
    )
    return np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5


def test_bot_classifier_meets_auc_threshold_on_holdout_week(spark, large_feed):
    rows = predictions.bot_classifier(spark, large_feed).collect()
    expected = query_duckdb(
        large_feed,
        f"""WITH {VALID_FIRST_ARRIVALS_CTE}, acted AS (SELECT * FROM countable WHERE actor_login <> '')
        SELECT actor_login, count(*) FROM acted WHERE created_time >= (SELECT max(created_time)::DATE - 6 FROM acted)
        GROUP BY ALL HAVING count(*) >= 5""",
    )
    assert sorted(row[:2] for row in rows) == sorted(
        tuple(row.values()) for row in expected
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert area_under_curve(rows) >= 0.75


def test_bot_score_depends_on_behaviour_not_login(spark):
    def make_hourly_events(login, day):
        return [(login, "r", CREATE, at(f"{hour:02}:00", day)) for hour in range(24)]

    def make_evening_events(login, day):
        return [(login, "r", WATCH, at(f"19:{minute:02}", day)) for minute in range(6)]

    rows = [
        row for n in range(4) for row in make_hourly_events(f"{n}[bot]", "2024-01-01")
    ]
    rows += [
        row for n in range(9) for row in make_evening_events(f"person{n}", "2024-01-01")
    ]
    rows += [
        row
        for login in ("0[bot]", "hidden", "", None)
        for row in make_hourly_events(login, "2024-01-08")
    ]
    rows += make_evening_events("1[bot]", "2024-01-02")
    scores = dict(
        collect_sorted_rows(
            bots.compute_bot_scores(create_df(spark, rows, EVENT_SCHEMA)),
            "actor_login",
            "score",
        )
    )
    assert scores.keys() == {"0[bot]", "hidden", "1[bot]"}
    assert scores["0[bot]"] == pytest.approx(scores["hidden"])
    assert scores["hidden"] > 0.5 > scores["1[bot]"]


def test_forecast_outperforms_mean_baseline(spark, large_feed):
    rows = predictions.activity_forecast(spark, large_feed).collect()
    forecast_date = rows[0].hour_start.date()
    events = query_duckdb(
        large_feed,
        f"WITH {VALID_FIRST_ARRIVALS_CTE} SELECT type, date_trunc('hour', created_time) AS hour FROM countable",
    )
    actual = Counter((row["hour"], row["type"]) for row in events)
    train_counts = Counter(
        row["type"] for row in events if row["hour"].date() < forecast_date
    )
    train_hours = 24 * (forecast_date - min(actual)[0].date()).days

    assert (
        forecast_date == max(actual)[0].date() and len({row[:2] for row in rows}) == 96
    )
    assert all(row.actual == actual[row[:2]] and row.predicted >= 0 for row in rows)
    absolute_error = sum(abs(row.actual - row.predicted) for row in rows)
    assert absolute_error < sum(
        abs(row.actual - train_counts[row.event_type] / train_hours) for row in rows
    )


def test_forecast_excludes_target_date_from_training(spark):
    history = [
        ("ana", "r", PUSH, at("09:30", f"2024-01-0{day}"))
        for day in (1, 2, 3)
        for _ in range(4)
    ]
    target_date_spike = [("ana", "r", PUSH, at("15:00", "2024-01-04"))] * 50
    forecast_df = forecast.forecast_hourly_events(
        create_df(spark, history, EVENT_SCHEMA), date(2024, 1, 4)
    )
    backtest_df = forecast.forecast_hourly_events(
        create_df(spark, history + target_date_spike, EVENT_SCHEMA)
    )
    expected = [(at("09:00", "2024-01-04"), PUSH, 0, pytest.approx(4))]
    assert collect_sorted_rows(forecast_df.filter("predicted > 0")) == expected
    assert collect_sorted_rows(backtest_df.filter("predicted > 0")) == expected


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, large_feed):
    rows = predictions.repository_clusters(spark, large_feed).collect()
    shares = ", ".join(f"avg((type = '{name}')::INTEGER)" for name in MAIN_TYPES)
    type_share_rows = query_duckdb(
        large_feed,
        f"WITH {VALID_FIRST_ARRIVALS_CTE} SELECT repo_name, [{shares}] AS main FROM countable GROUP BY ALL HAVING count(*) >= 20",
    )
    features_by_repo = {
        row["repo_name"]: [*row["main"], 1 - sum(row["main"])]
        for row in type_share_rows
    }
    assert sorted(row.repository_name for row in rows) == sorted(features_by_repo)

    points = np.array([features_by_repo[row.repository_name] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    distances = np.linalg.norm(
        points[:, None] - [points[cluster_ids == n].mean(axis=0) for n in range(4)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.4 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("rare_types", [[WATCH], [WATCH, FORK, ""]])
def test_rare_profiles_form_separate_clusters(spark, rare_types):
    rows = [
        ("ana", f"r{n}", event_type, at("12:00"))
        for n, event_type in enumerate([PUSH] * 200 + rare_types)
    ]
    assignments = collect_sorted_rows(
        clusters.cluster_repositories(
            create_df(spark, rows, EVENT_SCHEMA), min_events=1
        ),
        "cluster_id",
        "distance",
    )
    assert sorted(Counter(assignments).values()) == [1] * len(rare_types) + [200]
    assert {distance for _, distance in assignments} == {0}


def test_recommendations_outperform_popularity_baseline(spark, large_feed):
    interactions = query_duckdb(
        large_feed,
        """SELECT actor_login, repo_id, min(received_at) >= (SELECT max(received_at)::DATE - 2 FROM flat_events) AS new
        FROM flat_events WHERE repo_id IS NOT NULL AND actor_login <> '' AND NOT ends_with(actor_login, '[bot]')
        GROUP BY actor_login, repo_id""",
    )
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    for interaction in interactions:
        (held_out if interaction["new"] else train)[interaction["actor_login"]].add(
            interaction["repo_id"]
        )
    popularity = Counter(
        repo for repositories in train.values() for repo in repositories
    )
    baseline_ranking = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    for actor, position, repo in collect_sorted_rows(
        predictions.repository_recommendations(spark, large_feed)
    ):
        recommended[actor].append(repo)
        assert (
            position == len(recommended[actor])
            and repo in popularity
            and repo not in train[actor]
        )

    def count_hits(actor, ranking):
        return len(
            held_out[actor]
            & set(islice((repo for repo in ranking if repo not in train[actor]), 10))
        )

    assert recommended.keys() == {
        actor for actor, repositories in train.items() if len(repositories) >= 3
    }
    assert all(len(set(ranking)) == 10 for ranking in recommended.values())
    assert sum(count_hits(*item) for item in recommended.items()) > sum(
        count_hits(actor, baseline_ranking) for actor in recommended
    )


def test_recommends_fewer_than_k_only_when_candidates_are_exhausted(spark):
    histories = {
        "all": range(1, 7),
        "ana": [1, 2, 3],
        "bo": [1, 2, 3, 6],
        "cy": [1, 6],
        "dee": [5],
    }
    rows = [
        (actor, repo, at("12:00"))
        for actor, repositories in histories.items()
        for repo in repositories
    ]
    recommended = collect_sorted_rows(
        recommendations.recommend(create_df(spark, rows, LINK_SCHEMA))
    )
    assert recommended == [
        ("ana", 1, 6),
        ("ana", 2, 5),
        ("ana", 3, 4),
        ("bo", 1, 5),
        ("bo", 2, 4),
    ]


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(3)
    histories = {
        f"a{n}": rng.sample(range(60), rng.choice([2, 5, 12, 55])) for n in range(40)
    }
    popularity = Counter(repo for history in histories.values() for repo in history)
    indexed_pairs = [
        pair
        for history in histories.values()
        for pair in permutations(enumerate(history), 2)
    ]
    cooccurrences = Counter(
        (a, b) for (i, a), (j, b) in indexed_pairs if abs(i - j) <= 4
    )

    def get_top_k(history):
        def score(repo):
            similarity = max(
                cooccurrences[seen, repo]
                / (popularity[seen] + 5)
                * (cooccurrences[seen, repo] >= 2)
                for seen in history
            )
            return popularity[repo] / len(histories) + similarity

        return sorted(
            popularity.keys() - history, key=lambda repo: (-score(repo), repo)
        )[:3]

    eligible_histories = {
        actor: history for actor, history in histories.items() if len(history) >= 3
    }
    expected = [
        (actor, *ranked_repo)
        for actor, history in eligible_histories.items()
        for ranked_repo in enumerate(get_top_k(history), 1)
    ]
    rows = [
        (actor, repo, at(f"12:{n:02}"))
        for actor, history in histories.items()
        for n, repo in enumerate(history)
    ]
    assert collect_sorted_rows(
        recommendations.recommend(create_df(spark, rows, LINK_SCHEMA), k=3, context=4)
    ) == sorted(expected)


def test_burst_spanning_two_tumbling_windows_scores_highest(spark):
    baseline_events = [
        make_event(f"{hour}:{minute:02}")
        for hour in (10, 11, 12)
        for minute in range(0, 60, 4)
    ]
    single_window_burst = [make_event("10:31")] * 30
    cross_window_burst = [make_event("11:58")] * 20 + [make_event("12:02")] * 20
    activity_df = window_activity(
        decode_valid_events(
            create_messages_df(
                spark, baseline_events + single_window_burst + cross_window_burst
            )
        )
    )
    scores = anomalies.compute_anomaly_scores(activity_df).collect()
    assert len(scores) == activity_df.count()
    assert max(scores, key=lambda row: row.score).window_start == at("11:58")


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(8)
    baseline_rows = [
        window(f"{hour}:{minute:02}", rng.randrange(2, 5), repo, day=f"2024-01-0{day}")
        for repo in ("acme/api", "")
        for day in range(1, 6)
        for hour in (10, 11, 12)
        for minute in range(0, 50, 5)
    ]
    injected_anomalies = {
        "volume_score": window("10:55", 60),
        "rhythm_score": window("03:00", 3),
        "mix_score": window("11:55", 3, kind=FORK),
    }
    control_rows = [
        window("10:01", 3),
        window("11:00", 6, minutes=10),
        window("10:02", 1, "never/tiled"),
    ]
    scores = anomalies.compute_anomaly_scores(
        create_activity_df(
            spark, [*baseline_rows, *injected_anomalies.values(), *control_rows]
        )
    ).collect()
    assert len(scores) == len(baseline_rows) + 6 and all(
        math.isfinite(row.score) and row.score >= 0 for row in scores
    )
    assert [row.volume_score for row in scores if row.event_count == 6] == [0]
    for score_column, (start, *_) in injected_anomalies.items():
        assert max((row[score_column], row.window_start) for row in scores)[1] == start
    top_rows = sorted(scores, key=lambda row: row.score)[-3:]
    assert {row.window_start for row in top_rows} == {
        start for start, *_ in injected_anomalies.values()
    }
