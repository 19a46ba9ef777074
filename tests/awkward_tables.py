"""Small synthetic test tables with nulls, duplicates, hot keys and dirty text."""

import random
from datetime import datetime, timedelta

from reelmill.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS
from tests.support import csv_text, write_tables

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "Ann",
    "Bo",
    "Cy",
    "Di",
    "Ed",
    "ann",
    " Bo",
    "Zoë",
    "",
    "Flo",
    "Gus",
    "Hal",
    "Ａmy",
    "\U00010330l",
]
TITLES = [
    "Kite",
    "kite ",
    " KITE",
    "Red\t Kite",
    "Été",
    "Été",
    'A "B", C',
    "Two\r\nLines",
    "a\\",
    " ",
    "",
    None,
]
TYPES = ["Movie"] * 5 + ["TV Show"] * 3 + ["movie", "Movie ", "", None]
GOOD_DATES = ["May 3, 2011", " MAY 30, 2011 ", "June 01, 2013", "December 9, 2016"]
DATES = [*GOOD_DATES, "Sep 3, 2011", "February 30, 2012", "", None]
YEARS = ["1999", "2001", "2001", "2007", "2019.0", " 2019", "-1", "73", "n/a", None]
GOOD_DURATIONS = ["90 min", "101 min", "007 min", "1 Season", "3 Seasons"]
DURATIONS = [*GOOD_DURATIONS, "2 Seasons, 45 min", "min", "99999999999 min", None]
DATES_WITH_YEARS = [
    "1999-01-02",
    "1999",
    "2001-13-40",
    "20071030",
    "1971-01-01",
    "0000-00-00",
]
RELEASE_DATES = [*DATES_WITH_YEARS, "30/10/1995", " 1999", "", None]
GENRES = [
    "{'id': 1, 'name': 'Drama'}",
    "{'id': 0, 'name': 'Drama', 'nickname': 'x'}",
    '{"id": 2, "name": "Kid\'s"}',
    "{'name': 'Tournament'}",
    "{'id': 4, 'name': 'Love, Lost'}",
    "{'id': 5}",
]
START = datetime(2024, 3, 9, 20)


def write_edge_case_tables(folder):
    draw = random.Random(7)
    return write_tables(
        folder,
        titles=_with_duplicates(draw, [_random_title(draw) for _ in range(150)]),
        title_files=_random_deliveries(draw, TITLE_COLUMNS, _random_title),
        title_feed=_with_duplicates(
            draw, [_random_change(draw, change_id) for change_id in range(90)]
        ),
        movies=_with_duplicates(draw, [_random_movie(draw) for _ in range(120)]),
        movie_files=_random_deliveries(draw, MOVIE_COLUMNS, _random_movie_record),
        triplets_a=[
            (row_id, draw.randint(0, 50), draw.randint(0, 5)) for row_id in range(40)
        ],
        triplets_b=[
            (row_id, draw.randint(0, 50), draw.randint(0, 5))
            for row_id in [*range(25, 50), 2**40]
        ],
        triplet_feed=_with_duplicates(
            draw, [_random_entry(draw, entry_id) for entry_id in range(90)]
        ),
    )


def _with_duplicates(draw, rows):
    """Duplicate some rows, repeat one until it makes up about a third of the table, and shuffle the result."""
    rows = rows + draw.sample(rows, 10) + [rows[3]] * (len(rows) // 2)
    return draw.sample(rows, len(rows))


def _random_delimited_list(draw, items, max_items):
    return (
        None
        if draw.random() < 0.1
        else ", ".join(draw.choices(items, k=draw.randint(1, max_items)))
    )


def _random_key(draw, num_keys):
    return draw.choice([None, 1, 1, 1, *[draw.randrange(num_keys) for _ in range(8)]])


def _random_title(draw):
    key = _random_key(draw, 90)
    return (
        None if key is None else f"s{key}",
        draw.choice(TYPES),
        draw.choice(TITLES),
        _random_delimited_list(draw, NAMES, 7),
        _random_delimited_list(draw, ["Peru", "Chad", "Fiji", "peru", "Chad,", ""], 3),
        draw.choice(DATES),
        draw.choice(YEARS),
        draw.choice(DURATIONS),
        _random_delimited_list(draw, ["Dramas", "Quiz", "Docs", "docs", ""], 3),
    )


def _random_movie(draw):
    entries = draw.choices(GENRES, k=draw.randint(0, 5))
    well_formed = f"[{', '.join(entries)}]"
    genres = draw.choice(
        [well_formed] * 8
        + [
            well_formed[:-3],
            GENRES[0],
            "[{'id': 1, 'name': None}]",
            f"{well_formed} junk",
            "",
            None,
        ]
    )
    return (
        _random_key(draw, 70),
        draw.choice(TITLES),
        draw.choice(RELEASE_DATES),
        genres,
    )


def _random_movie_record(draw):
    key, *fields = _random_movie(draw)
    return draw.choice([key] * 8 + [f"00{key}", f"{key}.0", "9" * 19]), *fields


def _random_deliveries(draw, columns, make_record):
    texts = ["", csv_text([columns])]
    for line_ending in ["\n", "\r\n"] * 3:
        records = [make_record(draw) for _ in range(20)]
        text = csv_text(
            [
                columns,
                *records[:17],
                (),
                records[17][:2],
                (*records[18], "x"),
                records[19],
            ],
            line_ending,
        )
        texts.append(draw.choice([text, text.removesuffix(line_ending)]))
    texts.append(texts[-1])
    return [
        (index - 2, START + timedelta(hours=draw.randrange(4)), text)
        for index, text in enumerate(texts)
    ]


def _random_change(draw, change_id):
    changed_at = START + timedelta(hours=7 * draw.randrange(10))
    delay = draw.choice(
        [
            timedelta(0),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
            timedelta(days=30),
        ]
    )
    return (
        change_id,
        changed_at,
        changed_at + delay,
        draw.choice([False, False, False, None, True]),
        *_random_title(draw),
    )


def _random_entry(draw, entry_id):
    value1 = draw.choice([None, -7, draw.randint(0, 50), draw.randint(0, 10**6)])
    sent_at = START + timedelta(hours=draw.randrange(99))
    return (
        entry_id,
        sent_at,
        _random_key(draw, 60),
        value1,
        draw.choice([None, 0, -2, 1, 3, 7]),
    )
