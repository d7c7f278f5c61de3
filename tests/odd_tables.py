"""Small edge-case tables with ties, duplicates, nulls, boundary values and hot keys.

All data, including the malformed documents, is synthetic.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from pushtide.sources.tables import (
    FEED,
    LANGUAGES,
    PAGES,
    POSTS,
    SIGHTINGS,
    SourceTable,
)
from tests.helpers import (
    TABLES,
    at,
    write_landing_file,
    make_page_body,
    record,
    make_sighting,
    to_arrow,
)

MIDNIGHT = 15 * 3600
BEGIN, END = MIDNIGHT - 3 * 3600, MIDNIGHT + 3600

LANGS = ["Python"] * 5 + ["Java"] * 3 + ["Go"] * 2 + ["Rust", "python", "Go ", ""]
NAMES = [f"owner{i % 17}/repo{i}" for i in range(220)]
EDGE_CASE_NAMES = [
    "",
    "noslash",
    "/x",
    "a/b/c",
    "Owner1/repo1",
    "é/ü",
    "😀/x",
    "\uffee/x",
    "a,b/c",
    None,
]
WORDS = [
    "a",
    "A",
    "the",
    "The",
    "tool",
    "data",
    "web",
    "fast",
    "Go",
    "API",
    "x",
    "zeta",
    "cli",
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "123 !!",
    "real-time\tA\nb é C++ 3.9  x",
    'say "hi" \\ \u2028 😀',
]

BAD_LINES = [
    None,
    "",
    "ping",
    '"ping"',
    "null",
    "[]",
    '{"Go": [{"full_name": "a/b"',
    'me": "a/b"}]}',
    '{"Go": []} trailing',
    '{"Go": []}]}',
    '{"Go": [{"full_name": "a/b"}]},"end of document":null}} junk',
    '{"Go": [{"full_name": "a/b"}], "Go": [{"full_name": "c/d"}]}',
    '{"Go": null}',
    '{"Go": [null]}',
    '{"Go": [{"full_name": "a/b"}, 3]}',
    '{"message": "slow down"}',
    '{"total_count": 1, "items": [{"full_name": "a/b"}]}',
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>502</html>",
    "null",
    "[]",
    "{}",
    '{"items": [{"full_name": "a/b"}',
    '{"items": []} trailing',
    '{"message": "slow down"}',
    '{"items": null}',
    '{"items": "[]"}',
    '{"items": {"full_name": "a/b"}}',
    '{"incomplete_results": "true", "items": [{"full_name": "odd/flag", "id": 1}]}',
    '{"incomplete_results": true, "items": [3, null, {"full_name": "odd/item", "id": 2}]}',
]
EDGE_CASE_PAYLOADS = [
    None,
    "null",
    "{}",
    '{"LanguageName": ["Go"',
    '{"LanguageName": "Go"}',
    '{"LanguageName": []}',
    '{"LanguageName": ["Go", "Java"], "countrepository": 3, "Toptenwords": [null, []]}',
]


def _random_time(random: Random) -> int:
    """Return a random time at coarse granularity, skewed towards the last tick and one hot minute."""
    if random.random() < 0.2:
        return random.choice([END, MIDNIGHT]) + random.choice([0, 0, 15, 59])
    return random.randrange(BEGIN, END, 30)


def _random_name(random: Random) -> str | None:
    candidates = random.choices([["bot/hot"], NAMES, EDGE_CASE_NAMES], [33, 60, 7])[0]
    return random.choice(candidates)


def _random_description(random: Random) -> str | None:
    if random.random() < 0.3:
        return random.choice(EDGE_CASE_TEXTS)
    return " ".join(random.choices(WORDS, k=random.randint(1, 6)))


def _random_push_time(random: Random, seen_at: int) -> int | None:
    tick = seen_at - seen_at % 60
    boundary_times = [
        tick - 1,
        tick,
        tick + 60,
        tick + 61,
        seen_at - 601,
        seen_at - 600,
        seen_at - 3600,
        -(10**8),
    ]
    return random.choice(
        [None, seen_at, seen_at, seen_at, seen_at - 60, *boundary_times]
    )


def _random_stars(random: Random) -> int | None:
    return random.choice([None, 0, 0, 1, 2, 9, 10, 99, 100, 1000, 25000])


def _random_record(random: Random, seen_at: int) -> dict:
    fields = record(
        _random_name(random),
        _random_push_time(random, seen_at),
        _random_stars(random),
        _random_description(random),
    )
    if random.random() < 0.2:
        field, value = random.choice(
            [("stargazers_count", v) for v in ("12", "n/a", "1.2k", 1.5, True, " 7")]
            + [
                ("pushed_at", v)
                for v in ("2023-02-30T10:15:00Z", "2022-03-14 09:00:00", "unknown")
            ]
        )
        fields[field] = value
    if random.random() < 0.1:
        del fields[random.choice(list(fields))]
    return fields


def _generate_sightings(random: Random) -> list[tuple]:
    rows, attributes_by_repo = [], {}
    for sighting_id in random.sample(range(-200, 400_000), 1200):
        name = _random_name(random)
        seen_at = _random_time(random)
        if name not in attributes_by_repo or random.random() < 0.1:
            attributes_by_repo[name] = random.choice(LANGS), _random_description(random)
        lang, description = attributes_by_repo[name]
        pushed_at = _random_push_time(random, seen_at)
        fractional_seconds = random.choice([0, 0, 0, 0.25, 0.999999])
        rows.append(
            make_sighting(
                sighting_id,
                seen_at + fractional_seconds,
                name,
                lang,
                pushed_at,
                _random_stars(random),
                description,
            )
        )
    return [*rows, make_sighting(500_000, BEGIN, "forth/only", "Forth")]


def _generate_feed_lines(random: Random) -> list[tuple]:
    rows = [
        (900 + i, at(_random_time(random)), text)
        for i, text in enumerate([*BAD_LINES, "{}"])
    ]
    for line_id in random.sample(range(900), 200):
        seen_at = _random_time(random)
        records_by_lang = {
            lang: [_random_record(random, seen_at) for _ in range(random.randint(0, 4))]
            for lang in random.sample(LANGS, random.choice([1, 1, 2]))
        }
        rows.append((line_id, at(seen_at), json.dumps(records_by_lang)))
    return rows


def _generate_pages(random: Random) -> list[tuple]:
    rows = []
    for index, page_id in enumerate(random.sample(range(900), 320)):
        seen_at = (
            _random_time(random) if index % 2 else END - random.randrange(0, 240, 5)
        )
        items = [
            {
                "id": random.choice([random.randrange(3000), None, "x"]),
                **_random_record(random, seen_at),
            }
            for _ in range(random.randint(0, 4))
        ]
        body = make_page_body(*items, incomplete=random.random() < 0.1)
        if index % 5 == 0:
            body = EDGE_CASE_BODIES[index // 5 % len(EDGE_CASE_BODIES)]
        rows.append(
            (
                page_id,
                random.choice([1, 1, 1, 2, 3]),
                at(seen_at),
                random.choice(LANGS),
                body,
            )
        )
    return rows


def _posts(random: Random) -> list[tuple]:
    rows = [
        (500 + i, 20 + i, at(END), payload)
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    for post_id in random.sample(range(500), 120):
        langs = random.choices([*LANGS, None], k=random.randint(1, 4))
        top_words = [
            [[w, random.randrange(9)] for w in WORDS[: random.randint(0, 13)]]
            for _ in langs
        ]
        document = {
            "LanguageName": langs,
            "countrepository": [random.choice([None, 5, 70]) for _ in langs],
            "countoneminutepush": [random.randrange(50) for _ in langs[1:]],
            "AverageStar": [random.choice([None, 3, 0.1, 12.5]) for _ in langs],
            "Toptenwords": top_words,
        }
        payload = (
            json.dumps(document)
            if random.random() < 0.9
            else random.choice(EDGE_CASE_PAYLOADS)
        )
        rows.append(
            (
                post_id,
                random.choice([1, 1, 1, *range(8)]),
                at(_random_time(random)),
                payload,
            )
        )
    return rows


def generate_edge_case_rows(seed: int = 7) -> dict[SourceTable, list[tuple]]:
    """Generate rows for every table, adding duplicates and shuffling rows in the append-only tables."""
    random = Random(seed)
    rows_by_table = {
        LANGUAGES: [("Python", True), ("Go", True), ("PHP", True), ("Java", False)]
    }
    for table, generate_rows in (
        (SIGHTINGS, _generate_sightings),
        (FEED, _generate_feed_lines),
        (PAGES, _generate_pages),
        (POSTS, _posts),
    ):
        rows = generate_rows(random)
        rows += random.choices(rows, k=len(rows) // 8)
        random.shuffle(rows)
        rows_by_table[table] = rows
    return rows_by_table


def write_tables(folder: Path, rows_by_table: dict[SourceTable, list[tuple]]) -> str:
    """Write each table as a directory of two part files."""
    for table in TABLES:
        for part_index in (0, 1):
            part = to_arrow(table.schema, rows_by_table.get(table, [])[part_index::2])
            write_landing_file(part, Path(table.path_in(str(folder))))
    return str(folder)
