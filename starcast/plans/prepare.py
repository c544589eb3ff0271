"""Filter and split the raw rating files for model training and evaluation."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.lookup import lookup
from starcast.operators.reports import union_by_kind, union_with_labels
from starcast.operators.selection import (
    after_year,
    find_k_core,
    label_statistics,
    filter_frequent_labels,
)
from starcast.operators.split import Split, stratified_split
from starcast.settings import (
    CUTOFF_YEAR,
    FREQUENT_LABEL_PERCENT,
    FREQUENT_LABEL_ROWS,
    SPLIT_SEED,
    TEST_PERCENT,
)
from starcast.sources.inputs import read_valid_ratings
from starcast.sources.tables import Table, publish, publish_all
from starcast.sources.workspace import resolve_output_folder

CORE_MIN_PAIRS = 10


@dataclass(frozen=True)
class PreparationConfig:
    """Settings for filtering the ratings and splitting them into train and test sets.

    Attributes:
        after_year: Only ratings made after this year are used.
        label_rows: A genre label is frequent if it has more ratings than this.
        label_percent: A label is also frequent if it has more than this percentage of the ratings.
        test_percent: Percentage of rows sampled for the test set.
        split_seed: Seed for the test sample.
        split_dir: Directory of a split written by :func:`split_train_test`, to load instead of creating one.
    """

    after_year: int = CUTOFF_YEAR
    label_rows: int = FREQUENT_LABEL_ROWS
    label_percent: float = FREQUENT_LABEL_PERCENT
    test_percent: int = TEST_PERCENT
    split_seed: int = SPLIT_SEED
    split_dir: str | None = None

    def split(self, spark: SparkSession, prepare: Callable[[], DataFrame]) -> Split:
        """Load the split from ``split_dir`` if set; otherwise split the rows that ``prepare`` returns."""
        if self.split_dir:
            return Split.load(spark, self.split_dir)
        return stratified_split(prepare(), self.test_percent, self.split_seed)


DEFAULT_PREPARATION = PreparationConfig()


class PreparedRatings:
    """Valid, recent ratings with a frequent genre label. Each property is computed on first access."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        preparation: PreparationConfig = DEFAULT_PREPARATION,
    ):
        self._spark = spark
        self._preparation = preparation
        self._data_dir = data_dir
        self._recent_dev = self._recent("dev")

    @cached_property
    def labels(self) -> Table:
        """Label statistics for recent ratings. Frequency is determined from the development file only."""
        return label_statistics(
            self._recent_dev,
            self._preparation.label_rows,
            self._preparation.label_percent,
        )

    @cached_property
    def dev(self) -> DataFrame:
        """The prepared development rows."""
        return filter_frequent_labels(self._recent_dev, self.labels)

    @cached_property
    def holdout(self) -> DataFrame:
        """The prepared holdout rows."""
        return filter_frequent_labels(self._recent("holdout"), self.labels)

    @cached_property
    def split(self) -> Split:
        """The train/test split of the development rows."""
        return self._preparation.split(self._spark, lambda: self.dev)

    def _recent(self, source: str) -> DataFrame:
        return read_valid_ratings(self._spark, self._data_dir, source).where(
            after_year(self._preparation.after_year)
        )


def prepare_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Filter both files to valid, recent ratings with a frequent genre label.

    Writes ``dev``, ``holdout`` and ``frequent_labels``.
    """
    prepared = PreparedRatings(spark, data_dir, preparation)
    tables = {
        "dev": prepared.dev,
        "holdout": prepared.holdout,
        "frequent_labels": prepared.labels.df.where("is_frequent").drop("is_frequent"),
    }
    published = publish_all(
        tables, resolve_output_folder(spark, out_dir, "prepare_ratings")
    )
    return union_with_labels(
        "source", {source: published[source] for source in ("dev", "holdout")}
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Split the prepared ratings (80/20 by default), stratified by rating, and return each row's assignment.

    Writes ``train`` and ``test``. Sampled rows whose user or movie is not in train cannot be scored
    and are written to ``dropped``.
    """
    folder = resolve_output_folder(spark, out_dir, "split_train_test")
    return PreparedRatings(spark, data_dir, preparation).split.save(folder)


def dense_core_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_pairs: int = CORE_MIN_PAIRS,
) -> DataFrame:
    """Filter the ratings to the k-core, where every user and movie is in at least ``min_pairs`` distinct pairs.

    Returns the users and movies in the core, and writes the ratings between them to ``ratings``.
    """
    ratings = read_valid_ratings(spark, data_dir)
    users, items = find_k_core(ratings, min_pairs)
    core_ratings = lookup(ratings, users.select(), items.select(), how="semi").select(
        *ratings.columns
    )
    publish(
        core_ratings,
        f"{resolve_output_folder(spark, out_dir, 'dense_core_ratings')}/ratings",
    )
    return union_by_kind({"user": users.df, "item": items.df})
