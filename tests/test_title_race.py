"""Test the season projection against an exhaustive enumeration of the remaining outcomes."""

import itertools
import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from goalsheet.plans.ratings import jobs
from goalsheet.plans.ratings.title_race import (
    OPEN_SEASON,
    poisson_outcome_probabilities,
    season_title_odds,
)
from goalsheet.sources.tables import read_matches
from tests.datasets import make_match, write_tables
from tests.support import played, rows

OUTCOME_POINTS = [(3, 0), (1, 1), (0, 3)]


def poisson(rate, most=40):
    if not rate:
        return np.eye(1, most)[0]
    return np.exp([n * math.log(rate) - rate - math.lgamma(n + 1) for n in range(most)])


def compute_outcome_probabilities(home_rate, away_rate, most=40):
    score_probs = np.outer(poisson(home_rate, most), poisson(away_rate, most))
    return (
        np.tril(score_probs, -1).sum(),
        np.trace(score_probs),
        np.triu(score_probs, 1).sum(),
    )


def compute_most_goals_probability(team, goal_pmfs):
    """Return the probability that ``team`` scores the most goals, splitting ties equally.

    ``goal_pmfs`` maps each team to its probabilities of finishing with 0, 1, 2, ... goals.
    """
    rival_pmfs = [pmf for team_id, pmf in goal_pmfs.items() if team_id != team]
    probability = 0
    for ties in itertools.product([False, True], repeat=len(rival_pmfs)):
        rival_probs = [
            pmf if is_tied else pmf.cumsum() - pmf
            for pmf, is_tied in zip(rival_pmfs, ties)
        ]
        probability += (goal_pmfs[team] * np.prod(rival_probs, axis=0)).sum() / (
            1 + sum(ties)
        )
    return probability


def enumerate_expected_rows(matches):
    """Compute one league's exact projection from (home, away, home goals, away goals) tuples."""
    scored = defaultdict(list)
    conceded = defaultdict(list)
    points = Counter()
    for home, away, *goals in matches:
        for team, (goals_for, goals_against) in ((home, goals), (away, goals[::-1])):
            scored[team].append(goals_for)
            conceded[team].append(goals_against)
            points[team] += 3 * (goals_for > goals_against) + (
                goals_for == goals_against
            )
    fixtures = sorted(
        set(itertools.permutations(scored, 2)) - {match[:2] for match in matches}
    )

    def estimate_goal_rate(team, opponent):
        return (mean(scored[team]) + mean(conceded[opponent])) / 2

    outcome_probs = [
        compute_outcome_probabilities(
            estimate_goal_rate(home, away), estimate_goal_rate(away, home)
        )
        for home, away in fixtures
    ]
    expected_points = Counter()
    title_probs = Counter()
    for outcomes in itertools.product(range(3), repeat=len(fixtures)):
        standings, probability = Counter(points), math.prod(
            probs[n] for probs, n in zip(outcome_probs, outcomes)
        )
        for pair, outcome in zip(fixtures, outcomes):
            standings.update(dict(zip(pair, OUTCOME_POINTS[outcome])))
        champions = [
            team for team in standings if standings[team] == max(standings.values())
        ]
        expected_points.update(
            {team: probability * total for team, total in standings.items()}
        )
        title_probs.update(dict.fromkeys(champions, probability / len(champions)))
    remaining_opponents = {
        team: [sum(pair) - team for pair in fixtures if team in pair] for team in scored
    }
    goal_pmfs = {
        team: np.roll(
            poisson(
                sum(estimate_goal_rate(team, opponent) for opponent in opponents), 120
            ),
            sum(scored[team]),
        )
        for team, opponents in remaining_opponents.items()
    }
    return [
        (team, points[team], len(opponents), expected_points[team], title_probs[team])
        + (compute_most_goals_probability(team, goal_pmfs),)
        for team, opponents in sorted(remaining_opponents.items())
    ]


@pytest.fixture(scope="module")
def leagues():
    rng = random.Random(3)

    def generate_matches(teams, nr_remaining):
        pairs = list(itertools.permutations(teams, 2))
        pairs = rng.sample(pairs, len(pairs) - nr_remaining)
        return [
            (*pair, rng.randrange(3), rng.randrange(3)) for pair in [*pairs, pairs[0]]
        ]

    return {
        -1: generate_matches(range(-2, 3), 7),
        2: generate_matches(range(4), 5),
        # A completed league with all teams tied, and a league with no goals.
        3: [(*pair, 1, 1) for pair in itertools.permutations(range(3), 2)],
        4: [(1, 2, 0, 0)],
        # Boundary case: exactly three quarters of the fixtures remain.
        5: [(1, 2, 2, 0), (2, 3, 1, 1), (4, 3, 0, 3)],
    }


@pytest.fixture(scope="module")
def season(spark, leagues, tmp_path_factory):
    cup_matches = [(1, 2, 1, 0), (3, 4, 1, 0)]
    invalid_matches = [(1, 9, None, 0), (9, 9, 1, 0), (9, 1, -1, 0), (None, 9, 1, 0)]
    league_matches = [
        *leagues.items(),
        (6, cup_matches),
        (2, invalid_matches),
        (None, [(1, 2, 1, 0)]),
    ]
    match_args = [
        (*match, league) for league, matches in league_matches for match in matches
    ]
    match_rows = [
        make_match(match_id, *args, OPEN_SEASON)
        for match_id, args in enumerate(match_args)
    ]
    match_rows += [*match_rows[:5], make_match(999, 1, 9, 5, 0, league=2)]
    return read_matches(
        spark, write_tables(tmp_path_factory.mktemp("race"), match_results=match_rows)
    )


@pytest.mark.parametrize("block_teams", [64, 2])
def test_odds_match_exhaustive_enumeration(season, leagues, block_teams):
    actual = rows(season_title_odds(season, block_teams=block_teams))
    expected = [
        (league, *row)
        for league, matches in leagues.items()
        for row in enumerate_expected_rows(matches)
    ]

    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    actual, expected = np.array(actual), np.array(expected)
    assert actual[:, 4] == pytest.approx(expected[:, 4], abs=1e-6)
    assert actual[:, 5:] == pytest.approx(expected[:, 5:], abs=0.03)
    for league in leagues:
        assert actual[actual[:, 0] == league, 5:].sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-9
        )


def test_odds_are_independent_of_row_order(season):
    assert rows(season_title_odds(season.repartition(5))) == rows(
        season_title_odds(season)
    )


@pytest.mark.parametrize(
    "rates", [(0, 0), (0, 2), (1.4, 1.1), (22, 11), (499, 480), (520, 490)]
)
def test_outcome_probabilities_equal_sum_over_scorelines(rates):
    win_probs, draw_probs = poisson_outcome_probabilities(
        *np.array(rates, float)[:, None]
    )
    assert (win_probs[0], draw_probs[0]) == pytest.approx(
        compute_outcome_probabilities(*rates, most=900)[:2], abs=1e-4
    )


def test_job_covers_all_leagues_except_cup(spark, sample_dir, empty_dir):
    pairs_by_league = defaultdict(set)
    for match in played(sample_dir):
        if match["season"] == OPEN_SEASON and match["league"] is not None:
            pairs_by_league[match["league"]].add((match["home"], match["away"]))
    expected = []
    for league, played_pairs in pairs_by_league.items():
        played_counts = Counter(itertools.chain(*played_pairs))
        if 4 * len(played_pairs) >= math.perm(len(played_counts), 2):
            expected += [
                (league, team, 2 * len(played_counts) - 2 - n)
                for team, n in played_counts.items()
            ]

    odds = jobs.season_title_odds(spark, sample_dir)
    assert rows(odds, "league_id", "team_id", "nr_remaining") == sorted(expected) != []
    assert jobs.season_title_odds(spark, empty_dir).collect() == []
