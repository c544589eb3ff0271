"""Small input tables covering the data quality issues and skew that the jobs must handle.

All ids, titles and text lines are synthetic, including the deliberately malformed ones.
"""

import math
import random
from datetime import UTC, datetime, timedelta

WEEK_SECONDS = 604_800
YEAR_1999 = 915_148_800
YEAR_2009 = 1_230_768_000

# Some ids differ only in their upper 32 bits.
USERS = [7, 7 + 2**32, -3, 0, 2**62, *range(100, 170)]
MOVIES = [417, 417 + 2**32, -9, 0, *range(20, 52)]
LABELS = [
    "Drama",
    "Comedy",
    "Comedy|Drama",
    "drama",
    "Drama ",
    "",
    "War| comedy ||War",
    "Ünï|ÇODE",
]
TITLES = [
    "Plain (1973)",
    "Spaced (2001)  ",
    "(1950) early",
    "Line (1999)\n",
    "",
    None,
    "映画 (١٩٩٩)",
    "😀",
]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, 0.0, -1.0, 5.5, 0.49, 3.7, 0.6, 4.999]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, YEAR_1999 - 1, YEAR_1999]

LINES = [
    '"user_id","item_id","rating","ts","title","genres"',
    '1,2,3.5,1000,"A, ""quoted"" title","Drama"',
    '1,2,3.5,1000,"A, ""quoted"" title","Drama"\r',
    '1,2,3.5,1000,"Two returns","Drama"\r\r',
    '1,2,3.5,1000,"Newline","Drama"\n',
    '-1,-2,5,-1,NA,""',
    '1,2,4,5,"NA","NA"',
    '1,2,4,5,"""",""""""',
    'NA,2,4,5,"No user","Drama"',
    '1,2,4,5,"No label",NA',
    '1,2,-0.5,5,"Negative","Drama"',
    '1,2,5.01,5,"Too high","Drama"',
    '999999999999999999,2,4,5,"Longest id","Drama"',
    '9999999999999999999,2,4,5,"Id too long","Drama"',
    '1e+05,2,4,5,"Exponent","Drama"',
    '1,2,3,5,5,"Decimal comma","Drama"',
    '1,2,NaN,5,"Not a number","Drama"',
    '1,2,4.,5,"Bare point","Drama"',
    '١,2,4,5,"Other digits","Drama"',
    ' 1,2,4,5,"Leading space","Drama"',
    '1,2,4,5,"Lone " quote","Drama"',
    '1,2,4,5,"Cut sho',
    '1,2,4,5,"Extra","Drama",1',
    '1,2,4,5,"Two\nlines","Drama"',
    '1,2,4,5,"' + 'long "" ' * 20_000 + '","Drama"',
    "",
    "\r",
    None,
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. One hot user, movie and timestamp each cover a third of the ratings."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.03):
        return rng.choice(replacements) if rng.random() < probability else value

    def sample_user_item():
        user = maybe_replace(
            rng.choice(USERS[: rng.randint(1, len(USERS))]), USERS[:1], 1 / 3
        )
        movie = maybe_replace(
            rng.choice(MOVIES[: rng.randint(1, len(MOVIES))]), MOVIES[:1], 1 / 3
        )
        return maybe_replace(
            user, [None, rng.randint(1000, 1040)], 0.06
        ), maybe_replace(movie, [None, rng.randint(900, 930)])

    def sample_rating():
        return maybe_replace(rng.randint(1, 10) / 2, EDGE_CASE_RATINGS, 0.08)

    def make_rating_rows(size):
        rows = []
        for _ in range(size):
            user, movie = sample_user_item()
            ts = maybe_replace(
                maybe_replace(
                    rng.randint(820_000_000, YEAR_2009), [1_100_000_000], 1 / 3
                ),
                EDGE_CASE_TIMESTAMPS,
            )
            label = maybe_replace(
                LABELS[(movie or 0) % len(LABELS)], [None, f"Rare {rng.randint(0, 12)}"]
            )
            title = maybe_replace(TITLES[(movie or 0) % len(TITLES)], TITLES)
            rows.append((user, movie, sample_rating(), ts, title, label))
        rows += rng.choices(rows, k=size // 20)
        row_ids = rng.sample(range(-500, 5 * size), len(rows))
        return [(row_id, *row) for row_id, row in zip(row_ids, rows, strict=True)]

    ratings = make_rating_rows(1500)
    leaked_rows = [(10**12 + i, *row[1:]) for i, row in enumerate(ratings[:10])]
    requests = [
        (
            request_id,
            *sample_user_item(),
            maybe_replace(
                YEAR_2009 + rng.randrange(0, 90) * 86_400, EDGE_CASE_TIMESTAMPS
            ),
        )
        for request_id in range(150)
    ]
    events = []
    for event_id in range(400):
        arrival_ts = YEAR_2009 + rng.randrange(0, 90) * 86_400
        ts = maybe_replace(
            arrival_ts
            - rng.choice(
                [0, 0, 1, -1, WEEK_SECONDS, WEEK_SECONDS + 1, 200 * WEEK_SECONDS]
            ),
            EDGE_CASE_TIMESTAMPS,
        )
        received_at = datetime.fromtimestamp(arrival_ts, UTC) + timedelta(
            microseconds=rng.choice([0, 1, -1])
        )
        events.append((event_id, *sample_user_item(), sample_rating(), ts, received_at))
    catalogue_ids = [*MOVIES[:-4], 5000]
    return {
        "ratings": ratings,
        "holdout_ratings": make_rating_rows(600) + leaked_rows,
        "movies": [
            (
                m,
                TITLES[m % len(TITLES)],
                maybe_replace(LABELS[m % len(LABELS)], [None], 0.1),
            )
            for m in catalogue_ids
        ],
        "rating_feed": rng.sample(events + events[:30] + events[:1] * 200, 630),
        "score_requests": rng.sample(requests + requests[:10] + requests[:1] * 80, 240),
        "rating_lines": list(enumerate(LINES + LINES[:3])),
    }
