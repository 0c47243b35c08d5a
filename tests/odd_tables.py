"""Small edge-case input tables with ties, duplicates, hot keys and invalid values.

All data is synthetic, including the corrupted ids and texts.
"""

import random
from datetime import datetime, timedelta

from reelrank.sources.schemas import CATALOG_COLUMNS, RATING_HEADER

HOT_MOVIE, HOT_USER, BIG_ID = 7, 1, 2**62
START = datetime(2025, 1, 1, 23, 0)

GENRES = [
    *["[{'id': 1, 'name': 'Heist'}]"] * 6,
    '[{"name": "HEIST", "id": 1}]',
    "[{'id': 1, 'name': 'Heist'}, {'id': 1, 'name': 'Heist'}]",
    "[{'id': 2, 'name': 'Space Opera'}, {'id': 1, 'name': 'Heist'}]",
    "[{'id': 3, 'name': 'Féerie'}]",
    "[{'id': 3, 'name': 'Féerie'}, {'id': 2, 'name': 'Space Opera'}]",
    "[{'id': 2, 'name': 'Space",
    "unrelated words",
    "[]",
    "",
    None,
]
TITLES = ["Twin", "Twin", "twin", "Twin ", "NA", "", None, "Café", "Café", "😀", "ｚ"]
BAD_IDS = [None, "", "-5", "+3", " 12", "12\n", "1.0", "１２", "1997-08-20", str(2**63)]
WORDS = "the Heist heist vault night train ÉTÉ été x 42 snake_case 夜行 tide".split()


def edge_case_tables() -> dict[str, list]:
    """Return edge-case rows keyed by table name, for use with ``write_tables``."""
    rng = random.Random(5)
    movie_ids = [*range(1, 60), BIG_ID]
    user_ids = [*range(1, 30), BIG_ID]

    def random_title(number):
        return rng.choice(TITLES) if rng.random() < 0.5 else f"Reel {number}"

    def random_text():
        return rng.choice(
            [None, "", "vault", " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))]
        )

    def random_timestamp():
        return START + timedelta(
            minutes=30 * rng.randrange(8), days=rng.choice([0, 0, 1, 9])
        )

    def random_factors(ids):
        constant_vectors = [[0.0] * 16, [1.0] * 16, [-1.0] * 16]
        random_vectors = ([rng.randint(-64, 64) / 128 for _ in range(16)] for _ in ids)
        return [
            (i, rng.randint(-2, 2) / 4, rng.choice([*constant_vectors, v, v]))
            for i, v in zip(ids, random_vectors)
        ]

    raw_ids = [*map(str, movie_ids[4:]), "007", "7", "0012", *BAD_IDS]
    rng.shuffle(raw_ids)
    pairs = [(HOT_USER, movie) for movie in movie_ids[:-5]] + [(2, HOT_MOVIE)] * 40
    pairs += [(user, HOT_MOVIE) for user in user_ids[:20]] + [
        (40, 70),
        (41, 70),
        (41, 71),
    ]
    pairs += [
        (rng.choice(user_ids), rng.choice(movie_ids[:-3] + [BIG_ID]))
        for _ in range(250)
    ]
    rng.shuffle(pairs)
    valid_ratings = [0.5, 2.0, 3.5, 4.0, 4.0, 5.0]
    events = [
        (
            event_id,
            rng.choice([None, HOT_USER, HOT_USER, 99, *user_ids[:9]]),
            rng.choice([None, HOT_MOVIE, HOT_MOVIE, 99, *movie_ids[:9]]),
            rng.choice(
                [*valid_ratings, *valid_ratings, 4.25, 0.0, 5.5, None, float("nan")]
            ),
            rng.choice([None, -1, *[1_735_689_599, 1_735_689_600, 1_600_000_000] * 3]),
            random_timestamp() + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
        )
        for event_id in range(150)
    ]
    updates = [
        (
            update_id,
            rng.choice([*raw_ids[:25], "80", "080", "81", "82", "83"]),
            random_title(update_id),
            rng.choice([*GENRES, "[{'id': 9, 'name': 'Novel'}]", "unheard"]),
            rng.random() < 0.25,
            random_timestamp(),
        )
        for update_id in range(60)
    ]
    lines = [RATING_HEADER, "1,7,4.0,5\r", "1,7,4,5\r\r", "", None, "\r"]
    lines += ["1,7", "1;7;4;5", "1,7,4,5,", "1, 7,4,5", "-1,7,4,5"]
    lines += [
        "1,07,0.5,5",
        "1,7,5.01,5",
        "1,7,.5,5",
        "1,7,4.,5",
        "1,7,NaN,5",
        f"{2**63},7,4,5",
    ]
    catalog_record = ",,,[],,7" + "," * 15 + "Twin"
    return {
        "movies": [
            dict(
                row_id=3 * i,
                id=raw_id,
                title=random_title(i),
                genres=rng.choice(GENRES),
                overview=random_text(),
            )
            for i, raw_id in enumerate(raw_ids)
        ][::-1],
        "ratings": [
            (
                i,
                user,
                movie,
                rng.choice(valid_ratings),
                rng.choice([1_600_000_000, 1_735_689_599]),
            )
            for i, (user, movie) in enumerate(pairs)
        ][::-1],
        "movie_files": [
            (
                "a.csv",
                ",".join(CATALOG_COLUMNS) + f"\n{catalog_record}\n{catalog_record}",
            )
        ],
        "rating_lines": [(i, "a.csv", line) for i, line in enumerate(lines)],
        "rating_feed": rng.sample(events + events[::4], len(events + events[::4])),
        "movie_updates": updates + updates[::5],
        "title_requests": [(i, random_title(i), random_timestamp()) for i in range(40)],
        "user_requests": [
            (i, rng.choice([None, HOT_USER, 99, *user_ids]), random_timestamp())
            for i in range(90)
        ],
        "user_factors": random_factors(user_ids[::2] + [500]),
        "movie_factors": random_factors(movie_ids[8:] + [HOT_MOVIE, 500]),
        "stop_words": [("name",), ("the",)],
        "documents": [(i, random_text()) for i in range(30)],
        "orders": [(1, 10), (2, None)],
        "lineitem": [(1, 5, 2.0), (1, 5, 2.0), (1, None, 1.0), (2, 5, 1.0), (3, 5, 1.0)]
        + [(1, 6, quantity) for quantity in (None, float("nan"), float("-inf"), -80.0)],
    }
