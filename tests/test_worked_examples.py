"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from goalsheet.registry import get_all_jobs
from tests.datasets import make_lines, make_match, write_tables
from tests.support import rows

JOBS = get_all_jobs()
OLD = "2014/2015"
NEW = "2015/2016"
MISSPELT = "2015/16"

MATCHES = [
    (1, 1, OLD, datetime(2014, 8, 1), 10, 20, 2, 0),
    (1, 1, OLD, datetime(2014, 8, 1), 10, 20, 2, 0),
    (2, 1, OLD, datetime(2014, 8, 8, 20), 20, 10, 2, 0),
    (3, 1, NEW, datetime(2015, 8, 1, 15), 10, 30, 1, 1),
    (4, 1, NEW, datetime(2015, 8, 1, 18), 10, 30, 0, 3),
    (5, 1, NEW, None, 40, 10, None, 4),
    (6, 9, MISSPELT, datetime(2015, 9, 1), 50, 50, -1, 0),
    (7, None, None, None, None, 20, None, None),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner over ``MATCHES`` and its leagues and teams, with optional table overrides."""
    teams = [(1, 10, "Reds", None), (1, 10, "Reds", None), (3, 20, "Later", None)]
    teams += [(2, 20, "Blues", None), (4, 30, "Reds", None), (40, None, "Nobody", None)]
    default_tables = {
        "match_results": MATCHES,
        "leagues": [(1, 7, "Alpha")],
        "team": teams,
    }

    def run_job(name, **overrides):
        input_dir = write_tables(
            tmp_path_factory.mktemp("worked"), **(default_tables | overrides)
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows(JOBS[name](spark, input_dir))
        ]

    return run_job


EXPECTED_ROWS = {
    "league_season_calendar": [
        (None, None, None, None, None, 0),
        (1, OLD, date(2014, 8, 1), date(2014, 8, 8), 7, 2),
        (1, NEW, date(2015, 8, 1), date(2015, 8, 1), 0, 1),
        (9, MISSPELT, date(2015, 9, 1), date(2015, 9, 1), 0, 1),
    ],
    "home_advantage": [
        (1, OLD, 2, 2, 0, 0, 1.0, 2.0, 0.0),
        (1, NEW, 2, 0, 1, 1, 0.0, -1.5, round(math.sqrt(4.5), 4)),
    ],
    "scoreline_distribution": [
        (OLD, 2, 0, 2, 1.0, 1),
        (NEW, 0, 3, 1, 0.5, 1),
        (NEW, 1, 1, 1, 0.5, 1),
    ],
    "biggest_wins": [
        (1, 1, OLD, 10, 20, 2, 2, 1),
        (2, 1, OLD, 20, 10, 2, 2, 1),
        (4, 1, NEW, 30, 10, 3, 3, 1),
    ],
    "league_standings": [
        (1, OLD, 10, "Reds", 2, 1, 0, 1, 2, 2, 3, 1),
        (1, OLD, 20, "Blues", 2, 1, 0, 1, 2, 2, 3, 1),
        (1, NEW, 10, "Reds", 2, 0, 1, 1, 1, 4, 1, 2),
        (1, NEW, 30, "Reds", 2, 1, 1, 0, 4, 1, 4, 1),
    ],
    "league_scoring_leaders": [
        (1, OLD, 10, "Alpha", "Reds", 2, 0.5),
        (1, OLD, 20, "Alpha", "Blues", 2, 0.5),
        (1, NEW, 30, "Alpha", "Reds", 4, 0.8),
    ],
    "scoring_race": [
        (1, OLD, date(2014, 8, 1), 2, 1, 10),
        (1, OLD, date(2014, 8, 8), 2, 2, 10),
        (1, NEW, date(2015, 8, 1), 4, 1, 30),
    ],
    "league_turnover": [
        (1, NEW, 20, "left"),
        (1, NEW, 30, "joined"),
        (1, NEW, 40, "joined"),
    ],
    "team_match_goals": [
        *[(1, OLD, "away", 20, 0)] * 2,
        *[(1, OLD, "home", 10, 2)] * 2,
        *[(2, OLD, "away", 10, 0), (2, OLD, "home", 20, 2)],
        *[(3, NEW, "away", 30, 1), (3, NEW, "home", 10, 1)],
        *[(4, NEW, "away", 30, 3), (4, NEW, "home", 10, 0)],
        *[(5, NEW, "away", 10, 4), (5, NEW, "home", 40, None)],
        *[(6, MISSPELT, "away", 50, 0), (6, MISSPELT, "home", 50, -1)],
        *[(7, None, "away", 20, None), (7, None, "home", None, None)],
    ],
    "team_season_totals": [
        (None, None, None, None, 1, None),
        (None, 20, "Blues", None, 1, None),
        (OLD, 10, "Reds", 4, 1, 4),
        (OLD, 20, "Blues", 2, 2, 4),
        (MISSPELT, 50, None, -1, 1, -1),
        (NEW, 10, "Reds", 5, 1, 5),
        (NEW, 30, "Reds", 4, 2, 5),
        (NEW, 40, None, None, 3, 5),
    ],
    "side_totals": [(10, 1, 4, 5), (40, None, None, None)],
    "total_version_differences": [(NEW, 30, None, 4, 4, "no_home_match")],
    "season_recency": [(None, 4), (OLD, 3), (MISSPELT, 2), (NEW, 1)],
    "all_season_leaders": [
        (None, None, None, None),
        (None, 20, "Blues", None),
        (OLD, 10, "Reds", 4),
        (MISSPELT, 50, None, -1),
        (NEW, 10, "Reds", 5),
    ],
    "all_time_team_ranking": [
        (None, None, None, 5),
        (10, "Reds", 9, 1),
        (20, "Blues", 2, 3),
        (30, "Reds", 4, 2),
        (40, None, None, 5),
        (50, None, -1, 4),
    ],
    "season_goal_change": [
        (10, OLD, 2, None, None, 2),
        (10, NEW, 1, 2, -1, 3),
        (20, OLD, 2, None, None, 2),
        (30, NEW, 4, None, None, 4),
    ],
    "recent_season_goal_matrix": [
        (10, 1, None, 2, None, None),
        (20, None, None, 2, None, None),
        (30, 4, None, None, None, None),
    ],
    "validate_matches": [
        *[(5, "missing_field"), (5, "missing_score")],
        *[(6, "bad_season"), (6, "negative_score"), (6, "same_team")],
        *[(7, "missing_field"), (7, "missing_score")],
    ],
    "reentered_matches": [(4, 3, False)],
    "match_column_profile": [
        ("away_team_api_id", 8, 0, 4, 3),
        ("away_team_goal", 8, 1, 4, 4),
        ("date", 8, 2, 5, 2),
        ("home_team_api_id", 8, 1, 4, 4),
        ("home_team_goal", 8, 2, 4, 3),
        ("id", 8, 0, 7, 2),
        ("league_id", 8, 1, 2, 6),
        ("season", 8, 1, 3, 3),
    ],
    "fixture_completeness": [(1, OLD, 2, 2, 0, 0, 0), (1, NEW, 3, 2, 4, 2, 1)],
    "team_key_conflicts": [(10, 2, [1], 1, 5), (20, 2, [2, 3], 2, 3)],
    "unknown_references": [
        ("league", 9, 1, date(2015, 9, 1), date(2015, 9, 1)),
        ("team", 40, 1, None, None),
        ("team", 50, 1, date(2015, 9, 1), date(2015, 9, 1)),
    ],
    "head_to_head": [
        (20, 10, 2, 1, 0, 1, 2, 2, datetime(2014, 8, 8, 20)),
        (30, 10, 2, 1, 1, 0, 4, 1, datetime(2015, 8, 1, 18)),
    ],
    "team_form": [
        *[(1, 10, 0, 0, 0, 0, None), (1, 20, 0, 0, 0, 0, None)],
        *[(2, 10, 1, 3, 2, 0, 7), (2, 20, 1, 0, 0, 2, 7)],
        *[(3, 10, 2, 3, 2, 2, 358), (3, 30, 0, 0, 0, 0, None)],
        *[(4, 10, 3, 4, 3, 3, 0), (4, 30, 1, 1, 1, 1, 0)],
    ],
    "team_streaks": [(10, 1, 1, 1, 0), (20, 1, 1, 1, 1), (30, 1, 2, 2, 2)],
    "match_details": [
        *[(*MATCHES[0], "Alpha", "Reds", "Blues")] * 2,
        (*MATCHES[2], "Alpha", "Blues", "Reds"),
        (*MATCHES[3], "Alpha", "Reds", "Reds"),
        (*MATCHES[4], "Alpha", "Reds", "Reds"),
        (*MATCHES[5], "Alpha", None, "Reds"),
        (*MATCHES[6], None, None, None),
        (*MATCHES[7], None, None, "Blues"),
    ],
    "stream_match_ingest": [
        *((*row, "Alpha") for row in MATCHES[1:6]),
        *((*row, None) for row in MATCHES[6:]),
    ],
    "curate_matches": [
        (1, 2, OLD, datetime(2014, 8, 1), False, "kept", 1),
        (2, 1, OLD, datetime(2014, 8, 8, 20), False, "kept", 2),
        (3, 1, NEW, datetime(2015, 8, 1, 15), False, "kept", 3),
        (4, 1, NEW, datetime(2015, 8, 1, 18), False, "reentered", 3),
        (5, 1, NEW, None, False, "quarantined", None),
        (6, 1, NEW, datetime(2015, 9, 1), True, "quarantined", None),
        (7, 1, None, None, False, "quarantined", None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_handles_duplicates_ties_and_nulls(run, name):
    assert run(name) == EXPECTED_ROWS[name]


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    matches = [*MATCHES[:4], make_match(8, 1, 2, 3, 1, league=None, season=None)]
    assert run("goal_rollup", match_results=matches) == [
        ("all", None, None, None, 4, 10, 2.5),
        ("country", None, None, None, 1, 4, 4.0),
        ("country", 7, None, None, 3, 6, 2.0),
        ("league", None, None, None, 1, 4, 4.0),
        ("league", 7, 1, None, 3, 6, 2.0),
        ("league_season", None, None, None, 1, 4, 4.0),
        ("league_season", 7, 1, OLD, 2, 4, 2.0),
        ("league_season", 7, 1, NEW, 1, 2, 2.0),
        ("season", None, None, None, 1, 4, 4.0),
        ("season", None, None, OLD, 2, 4, 2.0),
        ("season", None, None, NEW, 1, 2, 2.0),
    ]


def test_biggest_wins_ranks_equal_margins_by_winner_goals_and_keeps_ties_for_third(run):
    scores = [(5, 0), (1, 6), (3, 0), (0, 3), (2, 0), (9, 9)]
    actual = run(
        "biggest_wins",
        match_results=[make_match(n, 1, 2, *s) for n, s in enumerate(scores)],
    )
    assert [(row[0], row[-1]) for row in actual] == [(0, 2), (1, 1), (2, 3), (3, 3)]


def test_both_goal_total_definitions_handle_null_teams_and_scores(run):
    matches = [
        make_match(1, None, None, 2, 3),
        make_match(2, 1, 2, 4, None),
        make_match(3, 2, 3, 1, 1),
    ]
    expected_totals = [(None, 2, None, None), (1, 4, None, None), (2, 1, None, None)]
    assert run("side_totals", match_results=matches) == expected_totals
    assert run("total_version_differences", match_results=matches) == [
        (NEW, 1, 4, None, 4, "no_away_match"),
        (NEW, 2, 1, None, 1, "no_score"),
        (NEW, 3, None, 1, 1, "no_home_match"),
    ]


def test_previous_season_must_be_consecutive(run):
    matches = [make_match(1, 1, 2, 3, 0, season="2013/2014"), make_match(2, 1, 3, 1, 0)]
    assert run("season_goal_change", match_results=matches)[1] == (
        1,
        NEW,
        1,
        None,
        None,
        4,
    )
    assert run("league_turnover", match_results=matches) == []
    assert run("recent_season_goal_matrix", match_results=matches)[2] == (
        3,
        0,
        *[None] * 4,
    )


def test_form_uses_five_match_window_and_streaks_ignore_unplayed_matches(run):
    matches = [make_match(n, 1, 2, n, 0) for n in range(1, 8)] + [
        make_match(8, 1, 2, None, None)
    ]
    matches += [make_match(9, 2, 1, 0, 1), make_match(10, 2, 1, 0, 0)]
    assert (7, 1, 5, 15, 20, 0, 1) in run("team_form", match_results=matches)
    assert run("team_streaks", match_results=matches) == [
        (1, 8, 9, 8, 9),
        (2, 0, 1, 0, 1),
    ]


def test_flags_seasons_strictly_below_half_median_match_count(run):
    match_counts = {MISSPELT: 1, "a": 2, "b": 3, "c": 5, "d": 6, "e": 6, None: 1}
    seasons = [season for season, count in match_counts.items() for _ in range(count)]
    matches = [
        make_match(n, 1, 2, None, None, season=season)
        for n, season in enumerate(seasons)
    ]
    actual = run("thin_league_seasons", match_results=matches + matches[:1] * 5)
    assert actual == [(1, MISSPELT, "Alpha", 1, 4.0)]


def test_validates_season_label_and_july_to_june_date_range(run):
    datetime_args = [
        (2015, 6, 30, 23, 59),
        (2015, 7, 1),
        (2016, 6, 30, 23, 59),
        (2016, 7, 1),
    ]
    matches = [
        make_match(n, 1, 2, when=datetime(*args))
        for n, args in enumerate(datetime_args)
    ]
    matches += [
        make_match(4, 1, 2, season=f"{NEW} "),
        make_match(5, 1, 2, season="2015/2017"),
    ]
    assert run("validate_matches", match_results=matches * 2) == [
        *[(0, "date_outside_season"), (3, "date_outside_season")],
        *[(4, "bad_season"), (5, "bad_season")],
    ]


def test_detects_duplicate_matches_across_leagues_with_null_safe_score_comparison(run):
    match_date = datetime(2016, 1, 1)
    matches = [
        make_match(n, 1, 2, None, None, league=n, when=match_date) for n in (5, 3, 5)
    ]
    matches.append(make_match(9, 2, 1, when=match_date))
    assert run("reentered_matches", match_results=matches) == [(5, 3, True)]


def test_repairs_only_unambiguous_season_and_date_errors(run):
    autumn = datetime(2015, 10, 3, 15)
    next_autumn = datetime(2016, 10, 3, 15)
    matches = [
        make_match(1, 1, 2, when=datetime(2015, 7, 1)),
        make_match(2, 1, 2, when=datetime(2016, 6, 30)),
        *[make_match(3, 1, 2, when=next_autumn)] * 2,
        make_match(4, 1, 2, season=None, when=autumn),
        make_match(5, 1, 2, season=" 2015-16", when=autumn),
        make_match(6, 1, 2, season="2014/15", when=autumn),
        make_match(7, 1, 2, when=datetime(2016, 7, 1)),
        make_match(8, 1, 2, when=datetime(2017, 10, 3)),
        make_match(9, 1, 2, league=2, when=datetime(2016, 3, 1)),
        make_match(10, 1, 2, league=2, when=next_autumn),
        (11, *MATCHES[-1][1:]),
    ]
    assert run("match_season_repairs", match_results=matches) == [
        (3, NEW, next_autumn, "date_a_year_off", NEW, autumn),
        (4, None, autumn, "missing_label", NEW, autumn),
        (5, " 2015-16", autumn, "misspelt_label", NEW, autumn),
    ]


def make_player_rows(*measurements, born=None):
    return [
        (n, None, born, *height_weight) for n, height_weight in enumerate(measurements)
    ]


def test_converts_metres_and_kilograms(run):
    players = make_player_rows(
        (2.0, 200), (200.0, 80), (2.0, 80), (200.0, 200), (0.0, 80), (2.0, None)
    )
    assert run("player_unit_repairs", player=players * 2) == [
        (0, 2.0, 200, 200.0, 200, 22.6757),
        (1, 200.0, 80, 200.0, 176, 19.9546),
        (2, 2.0, 80, 200.0, 176, 19.9546),
        (5, 2.0, None, 200.0, None, None),
    ]


def test_bmi_bands_and_medians_per_birth_year(run):
    # At a height of two metres, BMI is the weight in pounds divided by 8.82.
    with_birth_date = make_player_rows(
        *((200.0, w) for w in (150, 180, 200, 250, None)), born=date(1990, 12, 31)
    )
    without_birth_date = [(8, None, None, 200.0, 441), (9, None, None, 0.0, 150)]
    assert run(
        "bmi_by_birth_year",
        player=[*with_birth_date, with_birth_date[0], *without_birth_date],
    ) == [
        (None, 1, 0, 0, 1, 50.0),
        (1990, 4, 1, 2, 1, 21.542),
    ]


def test_flags_bmi_outliers_three_iqrs_beyond_quartiles(run):
    players = make_player_rows(
        *((200.0, weight) for weight in (80, 180, 180, 185, 185, 190, 215, 441, None))
    )
    assert run("bmi_outliers", player=players + players[:1] * 9) == [
        (0, 200.0, 80, 9.0703, "low", 20.4082, 21.542),
        (7, 200.0, 441, 50.0, "high", 20.4082, 21.542),
    ]


def test_league_csv_lines_are_parsed_or_rejected(run):
    # The last two lines are intentionally malformed.
    csv_lines = [
        "id,country_id,name\r",
        '1,,"A, ""B"""\r',
        "",
        "2,5,",
        "2,5,",
        ",5,C",
        "3;5;D",
    ]
    assert run("load_leagues_csv", leagues_csv=make_lines(*csv_lines)) == [
        (2, True, 1, None, 'A, "B"'),
        *[(4, True, 2, 5, None), (5, True, 2, 5, None)],
        *[(6, False, None, None, None), (7, False, None, None, None)],
    ]
