"""Input tables for tests. All names, results and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from goalsheet.sources.schemas import TABLE_SCHEMAS

SEASONS = ["2012/2013", "2013/2014", "2014/2015", "2015/2016", "2016/2017"]
MALFORMED_SEASONS = [
    None,
    "",
    "2014/15",
    "2013/2014 ",
    "2010/2012",
    "2011",
    "２０１５/２０１６",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Reds",
    "reds",
    " Reds ",
    "Red",
    "Rods",
    "Re  ds",
    "Re ds",
    "Reds\t",
]
EDGE_CASE_NAMES += [
    'KS "Łąka"',
    "São, SAD",
    "D'Or",
    "Спартак",
    "спартаk",
    "Ball ⚽",
    "Ball 🏆",
    "Ball ～",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, schema, rows: list[tuple]) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def make_match(
    match_id,
    home_id,
    away_id,
    home_goal=1,
    away_goal=0,
    league=1,
    season="2015/2016",
    when=None,
):
    """Build a match row. By default, matches fall on consecutive days in ID order."""
    when = when or datetime(2015, 8, 1) + timedelta(days=match_id)
    return (match_id, league, season, when, home_id, away_id, home_goal, away_goal)


def upsert(message_id, row, sent_at=datetime(2017, 3, 1)):
    return (message_id, sent_at, "upsert", *row, None)


def delete(message_id, match_id, sent_at=datetime(2017, 3, 1)):
    return (message_id, sent_at, "delete", match_id, *[None] * 8)


def make_lines(
    *texts: str, first_id: int = 1, file_name: str = "delivery.csv"
) -> list[tuple]:
    return [(line_id, file_name, text) for line_id, text in enumerate(texts, first_id)]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, ties, duplicates, unknown IDs and unusual strings."""
    rng = random.Random(seed)

    def maybe_replace(value, *replacements, probability=0.06):
        return (
            rng.choice(replacements or [None]) if rng.random() < probability else value
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * (len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def generate_match(match_id):
        season = rng.choice(SEASONS)
        league = rng.choice([1, 1, 1, 2, 3, 4, 9])
        kickoff = datetime(int(season[:4]), 6, 28) + timedelta(
            hours=12 * rng.randrange(70)
        )
        team_pool = (
            [-3, 0, 1, 1, 1, 1, *range(2, 14)]
            if league == 1
            else range(league * 5, league * 6)
        )
        team_ids = [maybe_replace(rng.choice(team_pool)) for _ in range(2)]
        goals = [maybe_replace(rng.randrange(4), None, -1, 11) for _ in range(2)]
        season = maybe_replace(season, *MALFORMED_SEASONS, probability=0.12)
        return (
            match_id,
            maybe_replace(league),
            season,
            maybe_replace(kickoff),
            *team_ids,
            *goals,
        )

    def generate_team(row_id):
        return (
            row_id,
            maybe_replace(rng.randrange(-3, 24)),
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(EDGE_CASE_NAMES),
        )

    def generate_player(player_id):
        height = maybe_replace(
            rng.choice([170.18, 175.0, 180.34, 190.5]), None, 0.0, 1.8, probability=0.15
        )
        weight = maybe_replace(
            rng.randrange(120, 200, 4), None, 0, -5, 75, probability=0.2
        )
        birth_date = maybe_replace(date(rng.randrange(1980, 1984), 12, 31))
        return (player_id, rng.choice(EDGE_CASE_NAMES), birth_date, height, weight)

    def generate_message(message_id):
        sent_at = maybe_replace(
            datetime(2017, 3, 5, 2, 30) + timedelta(hours=24 * rng.randrange(20))
        )
        match_id = rng.choice([7, rng.randrange(380, 420), rng.randrange(380, 420)])
        if rng.random() < 0.15:
            return delete(message_id, match_id, sent_at)
        return (
            message_id,
            sent_at,
            maybe_replace("upsert", "DELETE", ""),
            *generate_match(match_id),
            None,
        )

    def to_csv_lines(table_name, rows):
        lines = [",".join(TABLE_SCHEMAS[table_name].names), ""]
        for row in rows:
            quoting = maybe_replace(csv.QUOTE_MINIMAL, csv.QUOTE_ALL, probability=0.2)
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
            line = buffer.getvalue()
            malformed = [
                line + ",",
                '"' + line,
                " " + line,
                line.replace(",", ";"),
                line + '"',
            ]
            lines.append(
                maybe_replace(
                    line, *malformed, line.replace("-07-", "-13-"), probability=0.2
                )
            )
        return make_lines(*(line + rng.choice(["", "\r"]) for line in lines))

    leagues = [
        (1, None, "Open Cup"),
        (2, 7, "Liga"),
        (3, 7, "Liga"),
        (4, 8, None),
        (5, 8, "liga"),
    ]
    return {
        "match_results": with_duplicates(
            [generate_match(match_id) for match_id in range(400)]
        ),
        "leagues": leagues,
        "team": with_duplicates([generate_team(row_id) for row_id in range(40)]),
        "player": with_duplicates(
            [generate_player(player_id) for player_id in range(120)]
        ),
        "match_feed": with_duplicates(
            [generate_message(message_id) for message_id in range(150)]
        ),
        "leagues_csv": to_csv_lines("leagues", leagues * 4),
        "team_csv": to_csv_lines(
            "team", [generate_team(rng.randrange(25, 60)) for _ in range(60)]
        ),
        "match_csv": to_csv_lines(
            "match_results", with_duplicates([generate_match(n) for n in range(120)])
        ),
    }
