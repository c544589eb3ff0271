"""Matrix factorization: a rating is the dot product of a user vector and a movie vector."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.arrays import GOLDEN_RATIO_64, mix64
from starcast.functions.statistics import double
from starcast.functions.vectors import dot
from starcast.operators.lookup import lookup, prune_to_batch_keys
from starcast.operators.reports import union_by_kind
from starcast.settings import FACTOR_DIMS, FACTOR_L2, FACTOR_PASSES, FACTOR_SEED
from starcast.sources.model_folder import load_model, save_model
from starcast.sources.tables import Table

ENTITY_KINDS = ("user", "item")
OPPOSITE_KIND = {"user": "item", "item": "user"}


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for matrix factorization.

    Attributes:
        dims: The number of latent factors.
        user_l2: The L2 penalty on user vectors, applied per rating.
        item_l2: The L2 penalty on movie vectors, applied per rating.
        passes: The number of training passes over the ratings.
        seed: The random seed for vector initialization and, with gradient descent, the update order.
        user_l1: The L1 penalty on user vectors, applied per rating.
        item_l1: The L1 penalty on movie vectors, applied per rating.
        learning_rate: The initial learning rate for stochastic gradient descent. If None, alternating
            least squares is used instead.
    """

    dims: int = FACTOR_DIMS
    user_l2: float = FACTOR_L2
    item_l2: float = FACTOR_L2
    passes: int = FACTOR_PASSES
    seed: int = FACTOR_SEED
    user_l1: float = 0.0
    item_l1: float = 0.0
    learning_rate: float | None = None

    def __post_init__(self) -> None:
        if min(self.dims, self.user_l2, self.item_l2, self.passes) <= 0:
            raise ValueError(f"Size, penalties and passes must all be positive: {self}")
        if (
            min(self.user_l1, self.item_l1) < 0
            or self.learning_rate is not None
            and self.learning_rate <= 0
        ):
            raise ValueError(
                f"Lasso penalties cannot be negative, and a learning rate must be positive: {self}"
            )

    def l2(self, kind: str) -> float:
        """Return the L2 (ridge) penalty for user or item vectors."""
        return self.user_l2 if kind == "user" else self.item_l2

    def l1(self, kind: str) -> float:
        """Return the L1 (lasso) penalty for user or item vectors."""
        return self.user_l1 if kind == "user" else self.item_l1

    def balanced(self) -> FactorSettings:
        """Return settings with equal L2 penalties whose optimum gives the same predictions.

        Scaling user vectors up and movie vectors down by the same factor preserves all dot products,
        so only the product of the two penalties matters. The L1 penalties are rescaled to compensate.
        """
        l2 = math.sqrt(self.user_l2 * self.item_l2)
        user_l1, item_l1 = (
            self.l1(kind) * math.sqrt(l2 / self.l2(kind)) for kind in ENTITY_KINDS
        )
        return replace(self, user_l2=l2, item_l2=l2, user_l1=user_l1, item_l1=item_l1)


def init_vectors(
    ids: np.ndarray, means: list[float | None], settings: FactorSettings, noise: float
) -> np.ndarray:
    """Initialize a vector per id and fit as a shared base vector plus uniform noise bounded by ``noise``.

    The noise depends only on the id and seed. The base vector's norm is the square root of the fit's mean
    rating, so user and movie vectors start at the same scale.
    """
    dim_offsets = np.arange(settings.dims, dtype=np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(
        mix64(ids.view(np.uint64) + settings.seed % 2**64)[:, None] + dim_offsets
    )
    base_vectors = np.outer(
        [abs(mean or 0) ** 0.5 for mean in means], np.eye(1, settings.dims)
    )
    return ((hashes[:, None] / 2**63 - 1) * noise + base_vectors).astype(np.float32)


@dataclass(frozen=True)
class FactorModel:
    """A fitted matrix factorization model.

    Attributes:
        settings: The hyperparameters used for training.
        mu: The mean training rating, used as the prediction for unseen users and movies.
        vectors: The ``user`` and ``item`` tables of id, rating count ``n`` and ``factors``.
    """

    settings: FactorSettings
    mu: float | None
    vectors: dict[str, Table]

    def factors(self, kind: str) -> Table:
        """Return the user or item vectors as a lookup table with a ``<kind>_factors`` column."""
        return self.vectors[kind].select(F.col("factors").alias(f"{kind}_factors"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` and an ``is_cold`` flag for cold-start rows, which fall back to the mean."""
        dot_product = dot("user_factors", "item_factors", self.settings.dims)
        score_columns = {
            "is_cold": F.expr("user_factors IS NULL OR item_factors IS NULL"),
            "prediction": F.coalesce(dot_product, F.expr(double(self.mu))),
        }
        joined = lookup(rows, self.factors("user"), self.factors("item"))
        return joined.withColumns(score_columns).drop("user_factors", "item_factors")

    def for_batch(self, rows: DataFrame) -> FactorModel:
        """Prune the model to the ids in a small batch so that scoring avoids shuffling a large table."""
        return replace(
            self,
            vectors={
                kind: prune_to_batch_keys(self.vectors[kind], rows)
                for kind in ENTITY_KINDS
            },
        )

    def listing(self) -> DataFrame:
        """Return all vectors as one DataFrame of ``kind``, ``entity_id``, ``n`` and ``factors``."""
        return union_by_kind({kind: self.vectors[kind].df for kind in ENTITY_KINDS})

    def save(self, path: str) -> FactorModel:
        """Save the model to a directory and return the reloaded model."""
        save_model(path, {"mu": self.mu, **asdict(self.settings)}, self.vectors)
        return self.load(self.vectors["item"].df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by :meth:`save`."""
        settings, vectors = load_model(spark, path)
        mu = settings.pop("mu")
        return cls(FactorSettings(**settings), mu, vectors)
