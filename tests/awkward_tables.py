"""Small raw tables with many nulls, duplicates, ties, hot keys and boundary values.

All values, including the malformed messages, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.raw import RAW_SCHEMAS
from tests.support import march_datetime

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " a ",
    "a",
    "A",
    'say "hi", twice',
    "back\\slash\n",
    "é",
    "\uff5e",
    "😀",
]
# Synthetic, deliberately corrupted messages.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "timed out",
    '{"host":"a"',
    '{"host":"a"} extra',
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write all raw tables to ``folder``. The rows are deterministic for a given ``seed``."""
    rng = random.Random(seed)
    tables = {
        **_generate_web_tables(rng),
        **_generate_feed_tables(rng),
        **_generate_sports_tables(rng),
        **_generate_gaming_tables(rng),
    }
    write_tables(folder, tables | _generate_correction_tables(rng))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write all raw tables to ``folder``. Those missing from ``tables`` are written empty."""
    for name, ddl in RAW_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_random_rows(rng: random.Random, count: int, **choices) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def _with_row_numbers(rows: list[dict], column: str) -> list[dict]:
    return [{**row, column: number} for number, row in enumerate(rows)]


def _generate_web_tables(rng: random.Random) -> dict[str, list[dict]]:
    # 19 days back is the start of daylight saving time in New York, when 02:30 doesn't exist.
    days_back = [-1, 0, 1, 2, 3, 4, 7, 8, 9, 13, 19, 28, 29, 30, 31, 32, 90]
    time_offsets = [
        timedelta(0),
        timedelta(hours=2.5),
        timedelta(hours=12),
        timedelta(1, 0, -1),
    ]
    midnights = [datetime(2023, 3, 31) - timedelta(days) for days in days_back]
    times = [
        None,
        *(midnight + offset for midnight in midnights for offset in time_offsets),
    ]
    referrers = [
        *["https://crewvane.example/"] * 12,
        *[
            "http://t.ex/crwv",
            "tXex",
            "https://WWW.www.Éa.example:80/",
            "a://b://c",
            "quillmoor",
        ],
        *EDGE_CASE_STRINGS,
    ]
    hits = _generate_random_rows(
        rng,
        3000,
        url=[
            *["/"] * 8,
            "/tasks",
            "/signup",
            "/api/v1/user",
            "/s?x&q=&q=b",
            "/s?q=a?b",
            "",
            None,
        ],
        referrer=referrers,
        user_id=[*[1] * 150, *[None] * 20, -5, 2**62, *range(2, 300)],
        device_id=[*[1] * 10, 2, 3, 4, 99, None],
        host=[*["big.example"] * 8, *EDGE_CASE_STRINGS],
        event_time=times,
    )
    devices = _generate_random_rows(
        rng,
        20,
        device_id=[1, 1, 2, 3, 4, 5, None],
        browser_type=["Straße", "unknown", "pilot", "Pilot", "", None],
        os_type=["unknown", "(overall)", "os", None],
        device_type=["phone", "", None],
    )
    events = _generate_random_rows(
        rng,
        600,
        event_id=range(300),
        ts=times,
        user_id=[*[1] * 10, None, *range(2, 30)],
        event_type=["view", "purchase", "purchase", "View", None],
        value=[0.0, 1.25, -3.0, 40.5, None, float("nan"), float("inf"), float("-inf")],
    )
    return {
        "web_events": hits + hits[:200],
        "devices": devices,
        "events": events + events[:100],
    }


def _generate_feed_tables(rng: random.Random) -> dict[str, list[dict]]:
    starts = [
        march_datetime(12, "02:30"),
        march_datetime(29, "23:50"),
        march_datetime(30, "14:00"),
    ]
    timestamps = [
        start + timedelta(seconds=s)
        for start in starts
        for s in (0, 299.999, 300, 600.001)
    ]
    times = [
        f"{timestamp.isoformat(timespec='milliseconds')}Z" for timestamp in timestamps
    ]
    invalid_times = [
        "2023-02-30T00:00:00.000Z",
        "2023-03-30T24:00:00.000Z",
        "2023-03-30T10:00:00Z",
    ]
    records = _generate_random_rows(
        rng,
        400,
        ip=[
            *["10.0.0.1"] * 6,
            *[
                "10.0.0.0",
                "10.0.0.255",
                "10.0.1.0",
                "10.0.16.0",
                "10.2.0.0",
                "255.255.255.255",
            ],
            *["10.0.0.256", " 10.0.0.1", "10.0.0.1\n", "10.0.1", "::1", "", None],
        ],
        host=["a", "a", "A", "", "é\n", None],
        referrer=["r", "", None],
        url=["/", "x" * 40_000, *EDGE_CASE_STRINGS],
        event_time=[*times, *invalid_times, f"{times[0]}\n", None],
    )
    payloads = [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in records]
    payloads += [
        *payloads[:60],
        *MALFORMED_PAYLOADS,
        "{}",
        '{"trace":{"host":"inner"}}',
    ]
    arrival_times = [
        march_datetime(29, "23:59"),
        march_datetime(30, "14:02:30"),
        datetime(2023, 4, 2),
    ]
    messages = [
        {"payload": text, "received_at": rng.choice(arrival_times)} for text in payloads
    ]
    base_ip = 10 * 2**24
    bounds = [
        (base_ip, base_ip + 2**17 - 1),
        (base_ip + 1, base_ip + 255),
        (base_ip + 200, base_ip + 4096),
    ]
    bounds += [(base_ip + 256, base_ip), (2**32 - 1, 2**40)]
    ip_ranges = _generate_random_rows(
        rng,
        5,
        country_code=["AA", "BB"],
        region_name=EDGE_CASE_STRINGS,
        city_name=EDGE_CASE_STRINGS,
    )
    for row, (ip_from, ip_to) in zip(ip_ranges, bounds, strict=True):
        row.update(ip_from=ip_from, ip_to=ip_to)
    return {
        "traffic_messages": _with_row_numbers(messages, "message_id"),
        "ip_ranges": ip_ranges,
    }


def _generate_sports_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = ["Ash", "ash", "Ash ", *(f"Player {number}" for number in range(25))]
    points = [None, 0.0, 10.0, 10.5, 15.0, 20.0, 20.5, 31.0]
    team_ids = [1, 1, 1, 2, 3, 4, None]
    seasons = _generate_random_rows(
        rng,
        200,
        player_name=names,
        season=range(2015, 2025),
        pts=points,
        ast=[None, 1.0],
        reb=[None, 2.0],
        weight=[None, 200],
        height=[None, "6-7", "6-10"],
        college=[None, None, *EDGE_CASE_STRINGS],
    )
    games = _generate_random_rows(
        rng,
        900,
        game_id=range(600),
        game_date_est=[None, *(date(2021, 1, day) for day in range(1, 9))],
        season=[None, 2016, 2021, 2022, 2026],
        home_team_id=team_ids,
        visitor_team_id=team_ids,
        home_team_wins=[0, 0, 1, 1, 1, 2, None],
    )
    details = _generate_random_rows(
        rng,
        700,
        game_id=[*[0] * 20, *range(60), 999, None],
        player_id=[*[1] * 40, *range(-3, 140), None],
        team_id=[*team_ids, *range(5, 30)],
        team_abbreviation=["AAA", "aaa", None],
        player_name=[*names, None],
        start_position=["F", "C", "G", "f", "", None],
        pts=points,
        reb=[None, 1.0, 2.0],
    )
    teams = _generate_random_rows(
        rng,
        12,
        team_id=team_ids,
        nickname=EDGE_CASE_STRINGS,
        city=EDGE_CASE_STRINGS,
        yearfounded=[None, 1950],
    )
    films = _generate_random_rows(
        rng,
        200,
        actorid=names,
        filmid=[text for text in EDGE_CASE_STRINGS if text is not None],
        actor=EDGE_CASE_STRINGS,
        film=EDGE_CASE_STRINGS,
        release_year=[None, *range(2016, 2024)],
        rating=[None, 5.9, 6.0, 6.1, 7.0, 7.9, 8.0, 8.1, 9.5],
        votes=[None, 10],
    )
    return {
        "player_seasons": seasons,
        "games": games,
        "game_details": details + details[:50],
        "teams": _with_row_numbers(teams, "line_no")[::-1],
        "actor_films": _deduplicate(films, "actorid", "filmid"),
    }


def _generate_correction_tables(rng: random.Random) -> dict[str, list[dict]]:
    corrections = _generate_random_rows(
        rng,
        80,
        received_on=[date(2023, 7, day) for day in (3, 10, 17)],
        player_name=[
            "Ash",
            "ASH",
            "New",
            None,
            *(f"Player {number}" for number in range(12)),
        ],
        season=[None, 2014, 2020, 2020, 2022, 2023],
        pts=[None, 0.0, 10.0, 15.0, 20.5],
        is_withdrawn=[True, True, False, None],
    )
    return {
        "player_season_corrections": _with_row_numbers(corrections, "correction_id")
    }


def _generate_gaming_tables(rng: random.Random) -> dict[str, list[dict]]:
    # IDs and tags that look numeric, including some that differ only when compared as strings.
    match_ids = [f"{number:03d}" for number in range(20)]
    tags = ["007", "7", "1e3", "1000"]
    new_year = datetime(2016, 1, 1)
    matches = _generate_random_rows(
        rng,
        30,
        match_id=match_ids,
        mapid=["m1", "m2", "m3", None],
        map_name=EDGE_CASE_STRINGS,
        is_team_game=[True, False, None],
        playlist_id=["p1", "p2", "", None],
        completion_date=[
            None,
            *(new_year + timedelta(d, 0, us) for d in (0, 1) for us in (-1, 0)),
        ],
    )
    players = {"match_id": [*match_ids, "999"], "player_gamertag": tags}
    details = _generate_random_rows(
        rng, 70, **players, player_total_kills=[None, 3], player_total_deaths=[0, 2]
    )
    medals = _generate_random_rows(
        rng,
        150,
        **players,
        medal_id=range(6),
        medal_name=EDGE_CASE_STRINGS,
        medal_count=[None, 1, 2],
    )
    details = _deduplicate(details, *players)
    medals = _deduplicate(medals, *players, "medal_id")
    return {
        "matches": _deduplicate(matches, "match_id"),
        "match_details": details + details[:10],
        "medals_matches_players": medals + medals[:20],
    }
