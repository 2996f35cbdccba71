import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalsheet.crosscheck import load_sql_statements
from goalsheet.operators import graph
from goalsheet.plans.matches import TEAM_ID_COLUMNS
from goalsheet.plans.teams import jobs
from goalsheet.plans.teams.identity import resolve_clubs
from goalsheet.sources.tables import read_matches, read_teams
from tests.datasets import make_match
from tests.support import assert_rows_close, played, run_duckdb_query, rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["larger_dir", "awkward_dir", "empty_dir"]
)


def build_adjacency_map(matches):
    opponents = defaultdict(set)
    for m in matches:
        opponents[m["home"]].add(m["away"])
        opponents[m["away"]].add(m["home"])
    return opponents


def compute_hop_counts(source, opponents):
    hops, queue = {source: 0}, [source]
    for team in queue:
        for neighbour in opponents[team] - hops.keys():
            hops[neighbour] = hops[team] + 1
            queue.append(neighbour)
    return hops


def compute_reference_components(matches):
    opponents = build_adjacency_map(matches)
    reachable = {team: compute_hop_counts(team, opponents) for team in opponents}
    return sorted(
        (team, min(component), len(component)) for team, component in reachable.items()
    )


def compute_reference_distances(matches, places=10):
    opponents = build_adjacency_map(matches)
    goals = Counter()
    for m in matches:
        goals.update({m["home"]: m["home_goal"], m["away"]: m["away_goal"]})
    top_teams = [
        t
        for t in opponents
        if sum(total > goals[t] for total in goals.values()) < places
    ]
    hops = {source: compute_hop_counts(source, opponents) for source in top_teams}
    return sorted(
        (
            team,
            *min(
                ((hops[t][team], t) for t in top_teams if team in hops[t]),
                default=(None, None),
            ),
        )
        for team in opponents
    )


@parametrize_datasets
def test_components_match_reference_bfs(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert rows(jobs.team_components(spark, input_dir)) == compute_reference_components(
        played(input_dir)
    )


@parametrize_datasets
def test_distances_match_reference_bfs(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert rows(
        jobs.opponent_distance(spark, input_dir)
    ) == compute_reference_distances(played(input_dir))


def test_long_chain_forms_single_component(spark, data_dir):
    teams = random.Random(5).sample(range(-5000, 5000), 1500)
    chain = [make_match(n, *pair) for n, pair in enumerate(zip(teams, teams[1:]))]
    result = jobs.team_components(spark, data_dir(match_results=chain))
    assert rows(result) == [(team, min(teams), 1500) for team in sorted(teams)]


def test_distances_on_chain_with_top_team_at_each_end(spark, data_dir, monkeypatch):
    chain = [make_match(n, n, n + 1, 0, 0) for n in range(1, 39)]
    input_dir = data_dir(
        match_results=[*chain, make_match(50, 40, 39, 9), make_match(51, 0, 1, 9)]
    )
    row_counts = []
    original_neighbours = graph._neighbours
    monkeypatch.setattr(
        graph,
        "_neighbours",
        lambda df: row_counts.append(df.count()) or original_neighbours(df),
    )

    result = jobs.opponent_distance(spark, input_dir, places=1)

    assert rows(result) == compute_reference_distances(played(input_dir), places=1)
    assert rows(result)[20] == (20, 20, 0)
    assert row_counts[0] == 40 and row_counts[10] < 30 and row_counts[-1] < 5
    assert len({path.rpartition("/")[0] for path in result.inputFiles()}) < 12


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir", "awkward_dir"])
def test_five_style_clusters_explain_most_variance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores_by_team = defaultdict(list)
    for m in played(input_dir):
        scores_by_team[m["home"]].append((m["home_goal"], m["away_goal"]))
        scores_by_team[m["away"]].append((m["away_goal"], m["home_goal"]))
    result = jobs.team_style_clusters(spark, input_dir)

    averages = [
        (team, *np.mean(scores, axis=0))
        for team, scores in scores_by_team.items()
        if len(scores) >= 10
    ]
    assert_rows_close(result.drop("cluster"), averages)
    result_array = np.array(rows(result))
    features = result_array[:, 1:3]
    clusters = result_array[:, 3]
    assert set(clusters) == set(range(5))
    inertia = sum(
        features[clusters == c].var(axis=0).sum() * (clusters == c).sum()
        for c in range(5)
    )
    assert inertia <= 0.4 * features.var(axis=0).sum() * len(features)


def test_merges_team_ids_only_when_names_and_match_history_agree(spark, data_dir):
    # Synthetic teams: (name, first year played, last year played, league).
    histories = {
        1: ("Harbour Rovers", 2008, 2010, 1),
        2: (" harbour  ROVERS", 2011, 2012, 1),
        3: ("Acme Harbour Rovers", 2013, 2014, 1),
        4: ("Hill Town", 2008, 2011, 1),
        5: ("Hill Towm", 2012, 2013, 1),
        6: ("United", 2008, 2014, 1),
        7: ("United", 2010, 2015, 1),
        8: ("Lakeside", 2008, 2009, 1),
        9: ("Lakeside", 2010, 2011, 2),
        10: ("Old Mill", 2008, 2008, 1),
        11: ("Old Mill", 2015, 2015, 1),
        12: ("Forest", 2008, 2009, 1),
    }
    names = {team: history[0] for team, history in histories.items()} | {
        13: "forest",
        14: "United",
    }
    team_rows = [(team, team, name, None) for team, name in names.items()] * 2
    team_rows += [(15, 15, "Vale", None), (16, 15, "Renamed Entirely", None)]
    matches = [
        (
            team * 10_000 + year,
            league,
            f"{year}/{year + 1}",
            datetime(year, 9, 1),
            team,
            99,
            1,
            0,
        )
        for team, (_, first_year, last_year, league) in histories.items()
        for year in range(first_year, last_year + 1)
    ]
    match_dated_year_early = (1, 1, "2011/2012", datetime(2010, 8, 1), 2, 99, 0, 0)
    input_dir = data_dir(
        team=team_rows, match_results=[*matches, match_dated_year_early]
    )
    result = jobs.club_identity_resolution(spark, input_dir)
    assert rows(result, "team_id", "club_id", "club_goals", "decision") == [
        (1, 1, 7, "merged"),
        (2, 1, 7, "merged"),
        (3, 1, 7, "merged"),
        (4, 4, 6, "merged"),
        (5, 4, 6, "merged"),
        (6, 6, 7, "namesake"),
        (7, 7, 6, "namesake"),
        (8, 8, 2, "namesake"),
        (9, 9, 2, "namesake"),
        (10, 10, 1, "namesake"),
        (11, 11, 1, "namesake"),
        (12, 12, 2, "merged"),
        (13, 12, 2, "merged"),
        (14, 14, None, "namesake"),
        (15, 15, None, "registered_again"),
        (99, 99, 0, "unique"),
    ]


def resolve_club_ids(spark, data_dir, histories):
    """Return (team_id, club_id) for each team merged into another ID.

    ``histories`` maps each synthetic team ID to ``(name, {year: league})``.
    """
    matches = [
        (
            team * 10_000 + year,
            league,
            f"{year}/{year + 1}",
            datetime(year, 9, 1),
            team,
            None,
            1,
            0,
        )
        for team, (_, league_by_year) in histories.items()
        for year, league in league_by_year.items()
    ]
    teams = [(team, team, name, None) for team, (name, _) in histories.items()]
    result = jobs.club_identity_resolution(
        spark, data_dir(team=teams, match_results=matches)
    )
    return rows(result.where("team_id != club_id"), "team_id", "club_id")


def test_merge_requires_similar_names_and_unambiguous_candidate(spark, data_dir):
    histories = {
        1: ("Real Alba", {2008: 1, 2009: 1}),
        2: ("Real Elmo", {2010: 1}),
        3: ("Real Alma", {2008: 2, 2010: 2}),
        4: ("Real Elma", {2008: 3, 2010: 3}),
        **{
            team: ("Twins", {year: 1})
            for team, year in ((5, 2008), (6, 2009), (7, 2009))
        },
        **{team: ("Heirs", {year: 1}) for team, year in ((8, 2008), (9, 2009))},
        10: ("Hairs", {2009: 1}),
    }
    assert resolve_club_ids(spark, data_dir, histories) == [(9, 8)]


def test_merges_ids_across_leagues_only_if_other_teams_move_between_them(
    spark, data_dir
):
    histories = {
        1: ("Port Vale", {2008: 2, 2009: 2, 2010: 2}),
        2: ("Port Vale", {2011: 1, 2012: 1}),
        3: ("Yo-Yo", {2008: 1, 2009: 2}),
        4: ("Climbers", {2008: 2, 2009: 2, 2010: 1}),
        5: ("Climbers", {2011: 1}),
        6: ("Abroad", {2010: 1}),
        7: ("Abroad", {2011: 3}),
    }
    assert resolve_club_ids(spark, data_dir, histories) == [(2, 1), (5, 4)]


def test_rekeyed_sample_teams_resolve_to_same_club(spark, larger_dir):
    id_offset = 10**12
    cutover_date = datetime(2012, 7, 1)
    teams = read_teams(spark, larger_dir)
    matches = read_matches(spark, larger_dir)
    before = {row.team_id: row for row in resolve_clubs(teams, matches).collect()}
    sampled_ids = [
        team
        for team, row in sorted(before.items())
        if row.team
        and row.first_day
        and row.first_day.year < 2011
        and row.last_day.year > 2013
    ][::5]
    is_after_cutover = F.coalesce(
        F.col("season") >= "2012", F.col("date") >= cutover_date
    )

    def remap_team_id(column):
        return F.col(column) + F.when(
            is_after_cutover & F.col(column).isin(sampled_ids), id_offset
        ).otherwise(0)

    rekeyed_teams = teams.where(F.col("team_api_id").isin(sampled_ids))
    rekeyed_teams = rekeyed_teams.withColumns(
        {key: F.col(key) + id_offset for key in ("id", "team_api_id")}
    )
    rekeyed_matches = matches.withColumns(
        {column: remap_team_id(column) for column in TEAM_ID_COLUMNS}
    )
    after = {
        row.team_id: row
        for row in resolve_clubs(teams.union(rekeyed_teams), rekeyed_matches).collect()
    }

    correctly_merged_ids = [
        team
        for team in sampled_ids
        if after[team + id_offset].club_id == after[team].club_id
    ]
    merged_ids = [
        team for team in sampled_ids if after[team + id_offset].nr_team_ids > 1
    ]
    assert len(sampled_ids) > 50
    assert len(correctly_merged_ids) >= 0.9 * len(sampled_ids)
    assert len(correctly_merged_ids) >= 0.99 * len(merged_ids)
    assert all(
        after[team].club_goals == before[team].club_goals
        for team in correctly_merged_ids
    )
    assert all(
        after[team].club_id == row.club_id
        for team, row in before.items()
        if row.first_day
    )


def test_club_resolution_preserves_teams_and_goals_and_never_merges_opponents(
    spark, awkward_dir
):
    result = jobs.club_identity_resolution(spark, awkward_dir).collect()
    totals = run_duckdb_query(
        awkward_dir, load_sql_statements()["all_time_team_ranking"]
    ).to_pylist()
    goals = {
        row["team_id"]: row["total_goal"]
        for row in totals
        if row["team_id"] is not None
    }

    club_by_team = {row.team_id: row.club_id for row in result}
    assert len(club_by_team) == len(result)
    assert club_by_team.keys() >= goals.keys()
    assert sum({row.club_id: row.club_goals or 0 for row in result}.values()) == sum(
        goals.values()
    )
    dated_matches = [m for m in played(awkward_dir) if m["date"]]
    assert all(
        club_by_team[m["home"]] != club_by_team[m["away"]] for m in dated_matches
    )


@pytest.mark.parametrize(
    "job", [jobs.team_style_clusters, jobs.club_identity_resolution]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
