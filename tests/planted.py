"""Small synthetic rating tables with known latent factors, for verifying matrix factorization.

Ratings are the dot product of user and movie factors plus noise, which a bias-only model cannot
explain. Some rows from the edge-case tables are also included.
"""

from datetime import UTC, datetime

import numpy as np

from tests.awkward import YEAR_1999, YEAR_2009, make_edge_case_tables

N_USERS = 200
N_NEW_USERS = 60
N_MOVIES = 80
FEED_DAYS = 180


def make_synthetic_tables(seed: int = 3) -> dict[str, list[tuple]]:
    """Generate rows for the ratings and holdout tables, and for a rating feed that includes new users."""
    rng = np.random.default_rng(seed)
    user_factors = rng.normal(0, 0.8, (N_USERS + N_NEW_USERS, 2))
    movie_factors = rng.normal(0, 0.8, (N_MOVIES, 2))

    def sample_rating(n_users, start, end):
        # All IDs share the same low 32 bits, and the first movie gets a fifth of all ratings.
        user = int(rng.integers(n_users))
        movie = int(rng.integers(N_MOVIES)) * int(rng.random() > 0.2)
        rating = np.clip(
            round(
                2
                * (3.2 + user_factors[user] @ movie_factors[movie] + rng.normal(0, 0.3))
            )
            / 2,
            0.5,
            5,
        )
        return user << 32, movie << 32, float(rating), int(rng.integers(start, end))

    def make_rating_rows(n_rows):
        rows = [sample_rating(N_USERS, YEAR_1999, YEAR_2009) for _ in range(n_rows)]
        return [
            (10**6 + i, *row, None, f"Label {row[1] % 3}") for i, row in enumerate(rows)
        ]

    events = [
        sample_rating(N_USERS + N_NEW_USERS, YEAR_2009, YEAR_2009 + FEED_DAYS * 86_400)
        for _ in range(4000)
    ]
    feed_rows = [
        (10**6 + i, *event, datetime.fromtimestamp(event[-1], UTC))
        for i, event in enumerate(events)
    ]
    edge_case_tables = make_edge_case_tables()
    return {
        "ratings": make_rating_rows(6000) + edge_case_tables["ratings"][:150],
        "holdout_ratings": make_rating_rows(1500)
        + edge_case_tables["holdout_ratings"][:40],
        "rating_feed": feed_rows
        + feed_rows[:50]
        + edge_case_tables["rating_feed"][:60],
    }
