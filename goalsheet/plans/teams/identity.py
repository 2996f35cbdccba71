"""Entity resolution that maps team ids to clubs.

A matching name is not sufficient, since rival teams can share one. Names only generate candidate
pairs, which are then checked against the match history:

* Registrations with the same ``team_api_id`` are the same team, regardless of name.
* A team succeeds another if their names are directly similar, it starts soon after the other's last
  match, and it starts in the league or cup where the other stopped, or in a league linked to it by
  promotion or relegation. Teams with overlapping active periods therefore remain separate.
  A team has at most one successor and one predecessor, and none if the best candidates tie.
* An id with no matches is a duplicate registration of the team with the same name, provided that
  exactly one team of that name has played.

Names are similar if they are equal ignoring case and whitespace, are at edit distance one, or
differ only by a leading word such as a sponsor. All names ever registered for an id are considered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.functions.names import name_key
from goalsheet.functions.seasons import season_start_year_from_date
from goalsheet.operators.graph import connected_components
from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.similarity import find_one_edit_pairs
from goalsheet.plans.matches import all_not_null, match_day, sides
from goalsheet.plans.names import with_team_name
from goalsheet.sources.scratch import materialize

MAX_GAP_DAYS = 730

# Minimum share of a league's transitions for another league to be linked, capping links at ten.
_MIN_PARTNER_SHARE = 0.1
# Minimum ratio of a team's matches to participating teams, which distinguishes leagues from cups.
_REGULAR_REACH = 0.25


def _aggregate_team_seasons(matches: DataFrame) -> DataFrame:
    """Aggregate the main league, first and last day, and goals per team and season start ``year``.

    The main league is where the team has the most matches; regular leagues take priority over cups.
    """
    # Ignore dates inconsistent with their season, since a mistyped year would extend a career.
    year = season_start_year_from_date(F.col("date"))
    is_in_season = F.col("season").startswith(year.cast("string"))
    dated_matches = matches.withColumns(
        {"day": F.when(is_in_season, match_day()), "year": F.when(is_in_season, year)}
    )
    team_league_stats = (
        sides(dated_matches, "league_id", "year", "day")
        .where(all_not_null("team_id"))
        .groupBy("team_id", "year", "league_id")
        .agg(
            F.count("league_id").alias("rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("goal").alias("team_goals"),
        )
    )
    league_sizes = team_league_stats.groupBy("year", "league_id").agg(
        F.count("*").alias("teams")
    )
    team_league_stats = null_safe_join(
        team_league_stats, league_sizes, ["year", "league_id"]
    )
    is_regular = F.col("rows") >= F.greatest(_REGULAR_REACH * F.col("teams"), F.lit(1))
    return team_league_stats.groupBy("team_id", "year").agg(
        F.max_by("league_id", F.struct(is_regular, "rows", "league_id")).alias(
            "league_id"
        ),
        F.max_by("league_id", F.struct("teams", "league_id")).alias("widest_league"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("team_goals").alias("team_goals"),
    )


def _aggregate_team_careers(team_seasons: DataFrame) -> DataFrame:
    return team_seasons.groupBy("team_id").agg(
        F.min_by("league_id", "year").alias("first_league"),
        F.max_by("league_id", "year").alias("last_league"),
        F.max_by("widest_league", "year").alias("last_cup"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("team_goals").alias("team_goals"),
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select(*reversed(pairs.columns)))


def _build_league_transitions(team_seasons: DataFrame) -> DataFrame:
    """Pair each ``first_league`` with every ``last_league`` a club could have come from."""
    previous_league = F.lag("league_id").over(
        Window.partitionBy("team_id").orderBy("year")
    )
    league_pairs = team_seasons.where(all_not_null("year", "league_id")).select(
        "league_id", previous_league
    )
    league_pairs = league_pairs.toDF("first_league", "last_league")
    transitions = _symmetrize_pairs(
        league_pairs.where(F.col("first_league") != F.col("last_league"))
    )
    transitions = transitions.groupBy(*league_pairs.columns).count()
    totals = transitions.groupBy("first_league").agg(F.sum("count").alias("total"))
    is_frequent = F.col("count") >= _MIN_PARTNER_SHARE * F.col("total")
    linked_leagues = (
        null_safe_join(transitions, totals, ["first_league"])
        .where(is_frequent)
        .select(*league_pairs.columns)
    )
    return linked_leagues.union(
        team_seasons.select("league_id", "league_id").distinct()
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return pairs of similar but non-identical registered names as ``name`` and ``old_name``."""
    distinct_names = names.select("name").distinct()
    name_without_prefix = F.regexp_extract("name", r"(?s)\A[^ ]+ ([^ ]+ .+)", 1)
    prefix_pairs = distinct_names.select(name_without_prefix, "name").toDF(
        "name", "old_name"
    )
    return prefix_pairs.join(distinct_names, "name", "semi").union(
        find_one_edit_pairs(distinct_names, "name")
    )


def _unique_team_per_key(
    df: DataFrame, keys: Sequence[str], team_col: str
) -> DataFrame:
    """Return the ``team_col`` value for each key, or null if the key has multiple teams."""
    return df.groupBy(*keys).agg(
        F.when(F.min(team_col) == F.max(team_col), F.min(team_col)).alias(team_col)
    )


def _select_best_match(
    candidates: DataFrame, team_col: str, candidate_col: str
) -> DataFrame:
    """Select the candidate with the smallest ``distance`` for each team, or null on a tie."""
    best_match = F.min(F.struct("distance", candidate_col))
    max_tied_id = F.min_by(
        candidate_col, F.struct("distance", F.bitwise_not(candidate_col))
    )
    unique_match = F.when(best_match[candidate_col] == max_tied_id, max_tied_id).alias(
        candidate_col
    )
    valid_candidates = candidates.where(all_not_null(team_col))
    return valid_candidates.groupBy(team_col).agg(
        unique_match, best_match["distance"].alias("distance")
    )


def _find_predecessors(
    careers: DataFrame,
    names: DataFrame,
    similar_names: DataFrame,
    transitions: DataFrame,
    max_gap_days: int,
) -> DataFrame:
    """Return pairs of a ``team_id`` and the ``predecessor`` it succeeds.

    Teams with the same name, league and day form one candidate, limiting fan-out on common names.
    """
    named_careers = careers.join(names, "team_id").where(all_not_null("first_day"))
    starts = _unique_team_per_key(
        named_careers, ["name", "first_league", "first_day"], "team_id"
    )
    last_competitions = F.posexplode(
        F.array_distinct(F.array("last_league", "last_cup"))
    )
    ends = named_careers.select(
        "name", last_competitions.alias("is_cup", "last_league"), "last_day", "team_id"
    )
    ends = _unique_team_per_key(ends, ends.columns[:-1], "team_id")
    ends = ends.withColumnsRenamed({"name": "old_name", "team_id": "predecessor"})
    starts = starts.withColumn("old_name", F.col("name")).unionByName(
        starts.join(similar_names, "name")
    )
    gap_days = F.datediff("first_day", "last_day")
    candidates = (
        starts.join(transitions, "first_league")
        .join(ends, ["old_name", "last_league"])
        .where(gap_days.between(1, max_gap_days))
        .where((F.col("is_cup") == 0) | (F.col("first_league") == F.col("last_league")))
        .withColumn("distance", F.struct(F.col("name") != F.col("old_name"), gap_days))
    )
    best_predecessors = _select_best_match(candidates, "team_id", "predecessor")
    return (
        _select_best_match(best_predecessors, "predecessor", "team_id")
        .where(all_not_null("team_id"))
        .drop("distance")
    )


def _find_duplicate_registrations(names: DataFrame, careers: DataFrame) -> DataFrame:
    team_by_name = _unique_team_per_key(
        names.join(careers, "team_id", "semi"), ["name"], "team_id"
    ).dropna()
    teams_without_matches = names.join(careers, "team_id", "anti")
    candidates = null_safe_join(
        teams_without_matches, team_by_name.toDF("name", "holder"), ["name"], "inner"
    )
    return _unique_team_per_key(candidates, ["team_id"], "holder").dropna()


def _flag_similar_name_teams(names: DataFrame, similar_names: DataFrame) -> DataFrame:
    """Return the teams with a name similar to another team's, flagged with ``has_namesake``."""
    team_by_name = _unique_team_per_key(names, ["name"], "team_id").toDF(
        "old_name", "holder"
    )
    name_variants = names.withColumn("old_name", F.col("name")).unionByName(
        names.join(similar_names, "name")
    )
    name_matches = null_safe_join(name_variants, team_by_name, ["old_name"])
    name_matches = name_matches.where(~F.col("holder").eqNullSafe(F.col("team_id")))
    return name_matches.select("team_id", F.lit(True).alias("has_namesake")).distinct()


def resolve_clubs(
    teams: DataFrame, matches: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return one row per team id in either input, with its club and the club's all-time goals.

    A club uses the id and name of its lowest team id. ``decision`` is the first applicable of
    ``merged`` (with other team ids), ``registered_again`` (under the same team id), ``namesake``
    (not merged despite a similar name) and ``unique``.
    """
    registrations = teams.where(all_not_null("team_api_id")).select(
        "id",
        F.col("team_api_id").alias("team_id"),
        name_key(F.col("team_long_name")).alias("name"),
    )
    names = materialize(registrations.where(all_not_null("name")).drop("id").distinct())
    team_seasons = materialize(_aggregate_team_seasons(matches))
    careers = materialize(_aggregate_team_careers(team_seasons))
    similar_names = _symmetrize_pairs(materialize(_find_similar_names(names)))
    edges = _find_predecessors(
        careers,
        names,
        similar_names,
        _build_league_transitions(team_seasons),
        max_gap_days,
    )
    edges = edges.union(_find_duplicate_registrations(names, careers))
    clubs = connected_components(edges.toDF("source", "target"))

    club_teams = (
        registrations.groupBy("team_id")
        .agg(F.count_distinct("id").alias("nr_registrations"))
        .join(careers, "team_id", "full")
        .join(_flag_similar_name_teams(names, similar_names), "team_id", "left")
        .join(clubs.toDF("team_id", "component", "size"), "team_id", "left")
        .withColumn("club_id", F.coalesce("component", "team_id"))
        .fillna({"nr_registrations": 0})
    )
    club_totals = club_teams.groupBy("club_id").agg(
        F.count("*").alias("nr_team_ids"), F.sum("team_goals").alias("club_goals")
    )
    decision = (
        F.when(all_not_null("component"), "merged")
        .when(F.col("nr_registrations") > 1, "registered_again")
        .when(all_not_null("has_namesake"), "namesake")
        .otherwise("unique")
    )
    named_teams = with_team_name(
        with_team_name(club_teams, teams), teams, "club", "club_id"
    )
    return null_safe_join(named_teams, club_totals, ["club_id"]).select(
        "team_id",
        "team",
        "nr_registrations",
        "first_day",
        "last_day",
        "team_goals",
        decision.alias("decision"),
        "club_id",
        "club",
        "nr_team_ids",
        "club_goals",
    )
