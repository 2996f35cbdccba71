"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MATCH_FIELDS = [
    StructField("league_id", LongType()),
    StructField("season", StringType()),
    StructField("date", TimestampNTZType()),
    StructField("home_team_api_id", LongType()),
    StructField("away_team_api_id", LongType()),
    StructField("home_team_goal", LongType()),
    StructField("away_team_goal", LongType()),
]
MATCH_VALUE_COLUMNS = tuple(field.name for field in _MATCH_FIELDS)

MATCH_RESULTS_SCHEMA = StructType(
    [StructField("id", LongType(), nullable=False), *_MATCH_FIELDS]
)

LEAGUES_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("country_id", LongType()),
        StructField("name", StringType()),
    ]
)

TEAM_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("team_api_id", LongType()),
        StructField("team_long_name", StringType()),
        StructField("team_short_name", StringType()),
    ]
)

PLAYER_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("player_name", StringType()),
        StructField("birthday", DateType()),
        StructField("height", DoubleType()),
        StructField("weight", LongType()),
    ]
)

MATCH_FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType(), nullable=False),
        StructField("sent_at", TimestampNTZType()),
        StructField("change_type", StringType(), nullable=False),
        StructField("match_id", LongType(), nullable=False),
        *_MATCH_FIELDS,
        StructField("note", StringType()),
    ]
)

CSV_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("line", StringType(), nullable=False),
    ]
)

TABLE_SCHEMAS = {
    "match_results": MATCH_RESULTS_SCHEMA,
    "leagues": LEAGUES_SCHEMA,
    "team": TEAM_SCHEMA,
    "player": PLAYER_SCHEMA,
    "match_feed": MATCH_FEED_SCHEMA,
    "leagues_csv": CSV_LINES_SCHEMA,
    "team_csv": CSV_LINES_SCHEMA,
    "match_csv": CSV_LINES_SCHEMA,
}
