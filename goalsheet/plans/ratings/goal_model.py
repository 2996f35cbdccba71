"""A model of the goals each side scores, and the outcome probabilities derived from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import sum_or_zero
from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.propagation import SaltedGraph
from goalsheet.operators.skew import apply_per_group
from goalsheet.plans.matches import SCORE_COLUMNS, TEAM_ID_COLUMNS, is_played, sides
from goalsheet.sources.scratch import materialize, release, scratch_ledger

# Scales the logistic function to approximate the standard normal CDF.
_LOGISTIC_SCALE = 1.702
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class GoalModelSettings:
    """Goal model hyperparameters. The defaults performed best in a backtest on 2014/2015.

    ``prior_goals`` is a pseudocount that shrinks teams with few matches towards the average.
    Match weights decay by a factor of ``yearly_decay`` per season, down to ``weight_floor``.
    """

    prior_goals: float = 4
    iterations: int = 2
    yearly_decay: float = 0.85
    weight_floor: float = 0.2

    def recency_weight(self, season: str | None) -> Column:
        """Return the sample weight of a match when forecasting ``season``."""

        def parse_start_year(label: Column) -> Column:
            return F.substring(label, 1, 4).try_cast("int")

        seasons_between = F.greatest(
            parse_start_year(F.lit(season)) - parse_start_year(F.col("season")) - 1,
            F.lit(0),
        )
        return F.greatest(
            F.pow(self.yearly_decay, seasons_between), F.lit(self.weight_floor)
        )


DEFAULT_SETTINGS = GoalModelSettings()


def _fit_strengths(
    graph: SaltedGraph,
    par_scored: Column,
    par_conceded: Column,
    settings: GoalModelSettings,
) -> DataFrame:
    """Fit ``attack`` and ``defence`` per ``team_id`` by alternating updates (Maher, 1982).

    Each edge holds the goals that its target ``scored`` and ``conceded`` against its source.
    ``par_scored`` and ``par_conceded`` are the baselines for an average team. The result is
    materialized.
    """

    def estimate_strength(
        goals_col: str, baseline: Column, edges: DataFrame
    ) -> DataFrame:
        prior = settings.prior_goals
        strength = (F.sum(goals_col) + prior) / (
            F.sum(baseline * F.col("value")) + prior
        )
        return edges.groupBy("target").agg(strength.alias(goals_col))

    edges, attack_history = graph.edges.withColumn("value", F.lit(1.0)), []
    for _ in range(settings.iterations):
        attack_history.append(
            materialize(estimate_strength("scored", par_scored, edges))
        )
        defence = estimate_strength(
            "conceded", par_conceded, graph.send(attack_history[-1])
        )
        edges = graph.send(defence)
    strengths = materialize(
        attack_history[-1].join(defence, "target").toDF("team_id", "attack", "defence")
    )
    release(*attack_history)
    return strengths


@dataclass(frozen=True)
class GoalModel:
    """Fitted attack and defence strengths per team, with mean home and away goals as baselines.

    ``seen`` holds the training totals: ``matches``, ``home_goals``, ``away_goals`` and the outcome
    counts ``home``, ``draw`` and ``away``. ``meetings`` is an optional materialized table of those
    totals per home team (``target``) and away team (``source``), with min and max goals per side.
    """

    strengths: DataFrame
    home_par: float
    away_par: float
    seen: Row
    meetings: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        weight: Column | float = 1.0,
        settings: GoalModelSettings = DEFAULT_SETTINGS,
        keep_meetings: bool = False,
    ) -> "GoalModel":
        """Fit the model on deduplicated played matches, using ``weight`` as the sample weight."""
        played = matches.where(is_played()).withColumn("weight", F.lit(weight))
        scored, conceded, weight = F.col("goal"), F.col("conceded"), F.col("weight")
        is_home = F.col("side") == "home"
        total_aggs = {
            "matches": F.count_if(is_home),
            "home_goals": F.sum(F.when(is_home, scored)),
            "away_goals": F.sum(F.when(is_home, conceded)),
            "home": F.count_if(is_home & (scored > conceded)),
            "draw": F.count_if(is_home & (scored == conceded)),
            "away": F.count_if(is_home & (scored < conceded)),
        }
        min_max_aggs = [
            agg_func(F.when(is_home, goals)).alias(f"{name}_{side}")
            for name, agg_func in (("fewest", F.min), ("most", F.max))
            for side, goals in (("home", scored), ("away", conceded))
        ]

        def aggregate_head_to_head(results: DataFrame) -> DataFrame:
            edge_keys = F.col("opponent_id").alias("source"), F.col("team_id").alias(
                "target"
            )
            return (
                sides(results.distinct(), "first_team", "weight")
                .groupBy("first_team", *edge_keys)
                .agg(
                    F.sum(weight * scored).alias("scored"),
                    F.sum(weight * conceded).alias("conceded"),
                    sum_or_zero(F.when(is_home, weight)).alias("hosted"),
                    sum_or_zero(F.when(~is_home, weight)).alias("visited"),
                    *(agg_expr.alias(name) for name, agg_expr in total_aggs.items()),
                    *(min_max_aggs if keep_meetings else []),
                )
                .drop("first_team")
            )

        # A pair's matches share the lower team id, so one shuffle both deduplicates and aggregates.
        results = played.select(
            "id",
            *TEAM_ID_COLUMNS,
            *SCORE_COLUMNS,
            "weight",
            F.least(*TEAM_ID_COLUMNS).alias("first_team"),
        )
        with scratch_ledger() as scratch_tables:
            edges = apply_per_group(
                results,
                ["first_team"],
                gathered=aggregate_head_to_head,
                spread=aggregate_head_to_head,
            )
        graph = SaltedGraph(edges)
        release(*scratch_tables)
        training_totals = graph.edges.agg(
            *(sum_or_zero(name).alias(name) for name in total_aggs)
        ).first()
        # Smooth with one 1-1 pseudo-observation to keep both means positive.
        home_baseline = (training_totals.home_goals + 1) / (training_totals.matches + 1)
        away_baseline = (training_totals.away_goals + 1) / (training_totals.matches + 1)

        home_weight = F.col("hosted")
        away_weight = F.col("visited")
        strengths = _fit_strengths(
            graph,
            par_scored=home_weight * home_baseline + away_weight * away_baseline,
            par_conceded=home_weight * away_baseline + away_weight * home_baseline,
            settings=settings,
        )
        if keep_meetings:
            return cls(
                strengths, home_baseline, away_baseline, training_totals, graph.edges
            )
        release(graph.edges)
        return cls(strengths, home_baseline, away_baseline, training_totals)

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``expected_home`` and ``expected_away``. Unseen teams default to average strength."""
        enriched = fixtures
        for side, team_id_col in zip(("home", "away"), TEAM_ID_COLUMNS):
            strengths = self.strengths.toDF(
                team_id_col, f"{side}_attack", f"{side}_defence"
            )
            enriched = null_safe_join(enriched, strengths, [team_id_col]).fillna(
                1.0, strengths.columns[1:]
            )
        return enriched.select(
            *fixtures.columns,
            (self.home_par * F.col("home_attack") * F.col("away_defence")).alias(
                "expected_home"
            ),
            (self.away_par * F.col("away_attack") * F.col("home_defence")).alias(
                "expected_away"
            ),
        )


def outcome_probabilities() -> list[Column]:
    """Return ``p_home``, ``p_draw`` and ``p_away`` columns computed from expected goals.

    The margin is a difference of two Poisson counts, so its mean is the difference of the expected
    goals and its variance their sum. A win requires a margin above 0.5 (continuity correction).
    """
    home = F.col("expected_home")
    away = F.col("expected_away")

    def win_probability(expected_margin: Column) -> Column:
        return 1 / (
            1 + F.exp(-_LOGISTIC_SCALE * (expected_margin - 0.5) / F.sqrt(home + away))
        )

    p_home = win_probability(home - away)
    p_away = win_probability(away - home)
    probabilities = {"p_home": p_home, "p_draw": 1 - p_home - p_away, "p_away": p_away}
    return [
        (
            _MIN_PROBABILITY + (1 - len(probabilities) * _MIN_PROBABILITY) * probability
        ).alias(name)
        for name, probability in probabilities.items()
    ]
