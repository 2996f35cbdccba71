"""Test ratings against pure Python reference implementations and forecasts on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from goalsheet.plans.ratings import elo, jobs, strength, wins
from goalsheet.plans.ratings.forecasts import Backtest
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_matches
from tests.datasets import delete, make_match, upsert
from tests.support import assert_rows_close, played, rows

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
HOLDOUT_SEASON = "2015/2016"


def replay_elo(matches):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    count = Counter()
    valid_matches = [
        m for m in matches if m["league"] is not None and m["date"] is not None
    ]
    for m in sorted(valid_matches, key=lambda m: (m["date"], m["id"])):
        home = (m["league"], m["home"])
        away = (m["league"], m["away"])
        score = (
            0.5 if m["home_goal"] == m["away_goal"] else m["home_goal"] > m["away_goal"]
        )
        home_delta = 20 * (
            score - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400))
        )
        for team, delta in ((home, home_delta), (away, -home_delta)):
            rating[team] += delta
            peak[team] = max(peak[team], rating[team])
            count[team] += 1
    return [(*team, count[team], rating[team], peak[team]) for team in count]


def iterate_pagerank(matches):
    teams = {m[side] for m in matches for side in ("home", "away")}
    lost_to = {team: [] for team in teams}
    for m in matches:
        if m["home_goal"] > m["away_goal"]:
            lost_to[m["away"]].append(m["home"])
        elif m["home_goal"] < m["away_goal"]:
            lost_to[m["home"]].append(m["away"])
    score = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        contributions = Counter()
        for team in teams:
            for winner in lost_to[team] or teams:
                contributions[winner] += score[team] / len(lost_to[team] or teams)
        score = {team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams}
    return list(score.items())


def iterate_strengths(matches):
    ratings = []
    for season in {m["season"] for m in matches} - {None}:
        games = defaultdict(list)
        for m in matches:
            if m["season"] == season:
                games[m["home"]].append((m["away"], m["home_goal"], m["away_goal"]))
                games[m["away"]].append((m["home"], m["away_goal"], m["home_goal"]))
        avg_goals = mean(
            game[1] for team_games in games.values() for game in team_games
        )
        attack, defence = dict.fromkeys(games, 1), dict.fromkeys(games, 1)
        for _ in range(10):
            for rating, opponent_rating, goal_idx in (
                (attack, defence, 1),
                (defence, attack, 2),
            ):
                for team, team_games in games.items():
                    opponent_sum = sum(opponent_rating[game[0]] for game in team_games)
                    rating[team] = (sum(game[goal_idx] for game in team_games) + 1) / (
                        avg_goals * opponent_sum + 1
                    )
        ratings += [(season, team, attack[team], defence[team]) for team in games]
    return ratings


@parametrize_datasets
@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (jobs.elo_ratings, replay_elo),
        (jobs.win_pagerank, iterate_pagerank),
        (jobs.attack_defence_ratings, iterate_strengths),
    ],
)
def test_ratings_match_reference_implementation(
    spark, request, tables, job, brute_force
):
    input_dir = request.getfixturevalue(tables)
    assert_rows_close(job(spark, input_dir), brute_force(played(input_dir)))


@pytest.mark.parametrize(
    ("rate", "brute_force", "piece_rows"),
    [
        (elo.elo_ratings, replay_elo, 30),
        (wins.win_pagerank, iterate_pagerank, 6),
        (strength.attack_defence_ratings, iterate_strengths, 3),
    ],
)
def test_splitting_hot_keys_leaves_ratings_unchanged(
    spark, awkward_dir, rate, brute_force, piece_rows
):
    ratings_df = rate(read_matches(spark, awkward_dir), piece_rows=piece_rows)
    assert_rows_close(ratings_df, brute_force(played(awkward_dir)))


def test_elo_replays_each_cup_match_once_in_bounded_chunks(
    spark, data_dir, monkeypatch
):
    rng = random.Random(3)
    pairs = [rng.sample(range(1, 1500), 2) for _ in range(6000)]
    cup_matches = [
        make_match(
            n, 0 if n % 3 == 0 else home, away, rng.randrange(3), rng.randrange(3)
        )
        for n, (home, away) in enumerate(pairs)
    ]
    input_dir = data_dir(match_results=cup_matches)
    chunk_sizes, original_replay = [], elo._replay

    def spy_replay(matches, *args):
        chunk_sizes.append(matches.count())
        return original_replay(matches, *args)

    monkeypatch.setattr(elo, "_replay", spy_replay)
    ratings_df = elo.elo_ratings(read_matches(spark, input_dir), piece_rows=150)

    assert_rows_close(ratings_df, replay_elo(played(input_dir)))
    assert (sum(chunk_sizes), max(chunk_sizes)) == (6000, 150)


def test_pagerank_without_dangling_nodes(spark, data_dir):
    results = [
        make_match(1, 1, 2),
        make_match(2, 2, 3),
        make_match(3, 3, 1),
        make_match(4, 1, 3),
    ]
    input_dir = data_dir(match_results=results)
    assert_rows_close(
        jobs.win_pagerank(spark, input_dir), iterate_pagerank(played(input_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.elo_ratings,
        jobs.win_pagerank,
        jobs.attack_defence_ratings,
        jobs.fixture_forecasts,
        jobs.suspicious_results,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def split_train_test(input_dir):
    matches = [m for m in played(input_dir) if m["season"] is not None]
    holdout = {m["id"]: m for m in matches if m["season"] == HOLDOUT_SEASON}
    return [m for m in matches if m["season"] < HOLDOUT_SEASON], holdout


def test_expected_goals_outperform_training_mean_baseline(
    spark, larger_dir, output_dir
):
    training, holdout = split_train_test(larger_dir)
    result = rows(jobs.expected_goals_model(spark, larger_dir, output_dir=output_dir))

    assert [row[:3] for row in result] == sorted(
        (m["id"], m["home_goal"], m["away_goal"]) for m in holdout.values()
    )
    assert all(0 < prediction < math.inf for row in result for prediction in row[3:])
    mean_home, mean_away = (
        mean(m[g] for m in training) for g in ("home_goal", "away_goal")
    )
    baseline = (
        mean((h - mean_home) ** 2 + (a - mean_away) ** 2 for _, h, a, _, _ in result)
        / 2
    )
    mse = mean((h - x) ** 2 + (a - y) ** 2 for _, h, a, x, y in result) / 2
    assert mse <= 0.97 * baseline
    metrics = TableStore(spark, output_dir).read("goal_forecast_errors").first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (mse, baseline)
    )


def test_outcome_probabilities_outperform_class_prior_baseline(
    spark, larger_dir, output_dir
):
    def get_outcome(m):
        margin = m["home_goal"] - m["away_goal"]
        return "home" if margin > 0 else "away" if margin < 0 else "draw"

    training, holdout = split_train_test(larger_dir)
    result = jobs.match_outcome_model(
        spark, larger_dir, output_dir=output_dir
    ).collect()

    assert sorted(row[:2] for row in result) == sorted(
        (i, get_outcome(m)) for i, m in holdout.items()
    )
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in result)
    counts = Counter(map(get_outcome, training))
    baseline = mean(-math.log(counts[row.outcome] / len(training)) for row in result)
    log_loss = mean(-math.log(row[f"p_{row.outcome}"]) for row in result)
    assert log_loss <= 0.98 * baseline
    metrics = TableStore(spark, output_dir).read("outcome_forecast_errors").first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (log_loss, baseline)
    )


def test_holdout_and_later_scores_do_not_leak_into_forecasts(spark, awkward_dir):
    matches = read_matches(spark, awkward_dir)
    goals = F.col("home_team_goal")
    is_held_out = F.coalesce(F.col("season") >= HOLDOUT_SEASON, F.lit(True)) & (
        goals >= 0
    )
    altered_df = matches.withColumn(
        "home_team_goal", F.when(is_held_out, goals + 5).otherwise(goals)
    )

    columns = ("id", "expected_home", "expected_away")
    expected = rows(Backtest(matches, HOLDOUT_SEASON).goal_forecasts(), *columns)
    assert expected
    assert_rows_close(
        Backtest(altered_df, HOLDOUT_SEASON).goal_forecasts().select(*columns), expected
    )


def test_unseen_teams_are_forecast_when_training_data_has_no_goals(spark, data_dir):
    input_dir = data_dir(
        match_results=[make_match(1, 1, 2, 0, 0, season="2014/15"), make_match(2, 8, 9)]
    )
    (row,) = jobs.match_outcome_model(spark, input_dir).collect()
    assert row[:2] == (2, "home")
    assert min(row[2:]) > 0
    assert sum(row[2:]) == pytest.approx(1)


def test_no_forecasts_without_training_matches(spark, data_dir):
    input_dir = data_dir(
        match_results=[
            make_match(1, 1, 2),
            make_match(2, 1, 2, None, season="2014/2015"),
        ]
    )
    assert jobs.expected_goals_model(spark, input_dir).collect() == []


def test_only_pending_fixtures_from_feed_are_forecast(spark, data_dir):
    history = [
        make_match(n, *result)
        for n, result in enumerate([(1, 2, 4, 0), (2, 1, 0, 3)] * 20)
    ]
    abandoned = make_match(50, 1, 2, None, None, season="2014/2015")
    scheduled = [upsert(n, make_match(n, 2, 1, None, None)) for n in (60, 61, 62)]
    feed = [*scheduled, upsert(70, make_match(61, 2, 1, 0, 2)), delete(71, 62)]

    input_dir = data_dir(match_results=[*history, abandoned], match_feed=feed)
    (forecast,) = jobs.fixture_forecasts(spark, input_dir).collect()

    assert forecast.id == 60
    assert forecast.p_away > 0.6
    assert forecast.p_home + forecast.p_draw + forecast.p_away == pytest.approx(1)


def test_pending_fixtures_are_forecast_despite_later_or_malformed_seasons(
    spark, data_dir
):
    next_season_date = datetime(2016, 9, 1)
    results = [
        make_match(1, 1, 2),
        make_match(2, 3, 4, league=2, season="2016/2017", when=next_season_date),
        make_match(3, 1, 2, season="zzz", when=next_season_date),
    ]
    fixtures = [
        make_match(10, 2, 1, None, None),
        make_match(11, 4, 3, None, None, league=2),
        (12, *[None] * 7),
    ]
    feed = [upsert(n, row) for n, row in enumerate(fixtures)]

    forecasts = jobs.fixture_forecasts(
        spark, data_dir(match_results=results, match_feed=feed)
    )

    assert rows(forecasts, "id", "overdue") == [(10, False), (11, True), (12, False)]
    assert all(
        sum(p) == pytest.approx(1)
        for p in rows(forecasts, "p_home", "p_draw", "p_away")
    )


def test_suspicious_results_depend_on_team_history(spark, data_dir):
    # Synthetic league where team 1 always wins 7-0, followed by injected data entry errors.
    history = [make_match(n, 1, 2 + n % 6, 7, 0) for n in range(60)]
    history += [make_match(100 + n, 2 + n % 6, 1, 0, 7) for n in range(60)]
    history += [
        make_match(200 + n, 2 + n % 6, 2 + (n + 1) % 6, 1, 1) for n in range(300)
    ]
    anomalies = [
        make_match(901, 2, 3, -1, 1),
        make_match(902, 3, 4, 22, 1),
        make_match(902, 3, 4, 22, 1),
        make_match(903, 1, 5, 0, 7),
        make_match(904, 6, 7, 7, 7),
    ]
    suspicious_df = jobs.suspicious_results(
        spark, data_dir(match_results=history + anomalies)
    )
    assert rows(
        suspicious_df, "rank", "id", "reason", "suggested_home", "suggested_away"
    ) == [
        (1, 901, "negative_goals", None, None),
        (2, 902, "doubled_digit", 2, 1),
        (3, 903, "swapped", 7, 0),
        (4, 904, "unlikely_score", None, None),
    ]
