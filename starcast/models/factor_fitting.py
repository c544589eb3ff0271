"""Matrix factorization with alternating least squares (ALS), using the same code path at any scale.

Users and movies are hash-partitioned into blocks by their 64-bit ids, and one shuffle groups the ratings by block.
Each half-pass then takes one shuffle, which sends a vector once to each block that needs it. To handle skew, a hot
id's ratings stay in its partners' blocks, which send it partial normal equations to be summed and solved once.
Neither the blocking nor the hot-id threshold therefore affects a vector beyond rounding error. With an L1 penalty,
the same equations are solved by :mod:`starcast.functions.lasso`.

More blocks mean more vector replication, so blocks are as large as task memory allows. The ratings are bucketed
by block and never reshuffled. Each checkpoint truncates the lineage, stores one copy of each movie vector and
releases the shuffle files, so disk usage does not grow with the number of passes.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starcast.functions.arrays import coalesce_batches
from starcast.functions.vectors import from_matrix, build_vector
from starcast.models.factor_blocks import (
    Block,
    Cells,
    MessageAccumulator,
    BlockMessage,
    partition_cells,
    build_vector_messages,
)
from starcast.models.factor_descent import descend_factors
from starcast.models.factorization import (
    ENTITY_KINDS,
    OPPOSITE_KIND,
    FactorModel,
    FactorSettings,
    init_vectors,
)
from starcast.operators.lookup import lookup
from starcast.session import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    short_lived_shuffles,
)
from starcast.sources.catalog import (
    find_bucket_keys,
    get_max_buckets,
    materialize_copartitioned,
)
from starcast.sources.tables import Table, drop_scratch_tables, store

DEFAULT_SETTINGS = FactorSettings()

# An id with more ratings than this is hot. Its block keeps only the cells shared with ids that have even more
# ratings: at most the square root of the total rating count.
HOT_PARTNERS = 100_000
# An id is also hot above this many ratings per block, where its partial sums are smaller than its partners' vectors.
HOT_PARTNERS_PER_BLOCK = 200
# Use all cores if each block gets at least the minimum number of cells. The average block size never exceeds
# the maximum, counting each cell once per fit.
MIN_BLOCK_CELLS = 40_000
MAX_BLOCK_CELLS = 2_500_000
# Checkpoint interval, in passes.
PASSES_PER_TABLE = 5
# A matrix with more cells than this across all fits is checkpointed on every pass.
LARGE_CELLS = 5_000_000
# Each configuration keeps its own shuffle files, so concurrent fitting is limited to this many cells in total.
CELLS_AT_ONCE = 30_000_000

_INIT_NOISE = 0.3
_RATINGS_PER_CHUNK = 400_000
# The L1 penalty ramps up over this fraction of the passes. Without warmup, it would zero out latent factors that
# are still as small as the initialization noise, and an all-zero dimension never recovers.
_LASSO_WARMUP_FRACTION = 0.2
_MESSAGE_SCHEMA = "block int, vectors binary, ids binary, sums binary, sender bigint"
# A row with a ``solution`` is a compact form of all its block's pending vector messages.
_SOLUTION_SCHEMA = f"{_MESSAGE_SCHEMA}, solution binary"
_FACTOR_SCHEMA = "{}_id bigint, fit int, n bigint, factors array<float>"


@dataclass(frozen=True)
class RatingMatrix:
    """Block-partitioned ratings shared by several fits, each trained on a subset.

    Attributes:
        blocks: The ``user`` and ``item`` layout tables, with one row per block.
        means: The mean rating of each fit, or None if it has no rows.
        n_cells: The rating count (an upper bound on distinct user-movie pairs) times the number of fits.
        n_tasks: The number of tasks the blocks are distributed across.
    """

    blocks: dict[str, Table]
    means: list[float | None]
    n_cells: int
    n_tasks: int

    @classmethod
    def of(cls, rows: DataFrame, fits_on: Sequence[str] = ("true",)) -> "RatingMatrix":
        """Partition ``rows`` into blocks, with one fit per SQL predicate in ``fits_on``.

        The input is read three times, so it should be a scan or a stored table.
        """
        with short_lived_shuffles(rows.sparkSession):
            return cls._laid_out(rows, fits_on)

    @classmethod
    def _laid_out(cls, rows: DataFrame, fits_on: Sequence[str]) -> "RatingMatrix":
        spark = rows.sparkSession
        counts = build_vector(f"count_if({predicate})" for predicate in fits_on).alias(
            "counts"
        )
        totals = build_vector(
            f"sum(if({predicate}, rating, 0D))" for predicate in fits_on
        ).alias("totals")
        means = {
            str(fit): F.expr(f"try_divide(sum(totals[{fit}]), sum(counts[{fit}]))")
            for fit in range(len(fits_on))
        }
        sums = rows.groupBy("item_id").agg(F.count("*").alias("count"), counts, totals)
        movie_stats = store(sums, n_ratings=F.sum("count"), **means)
        n_ratings = movie_stats.metrics["n_ratings"] or 0
        cores = spark.sparkContext.defaultParallelism
        n_cells = n_ratings * len(fits_on)
        n_blocks = max(
            min(cores, n_ratings // MIN_BLOCK_CELLS), n_cells // MAX_BLOCK_CELLS + 1
        )
        if n_blocks > cores:
            n_blocks = math.ceil(n_blocks / cores) * cores
        hot_threshold = min(HOT_PARTNERS, HOT_PARTNERS_PER_BLOCK * n_blocks)

        def find_hot_ids(kind: str) -> Table:
            sizes = (
                movie_stats.df if kind == "item" else rows.groupBy("user_id").count()
            )
            renamed = sizes.selectExpr(f"{kind}_id", f"count AS {kind}_size")
            return store(renamed.where(f"{kind}_size > {hot_threshold}"), f"{kind}_id")

        hot_tables = run_concurrently(
            spark, *[partial(find_hot_ids, kind) for kind in ENTITY_KINDS]
        )
        n_tasks = min(n_blocks, get_max_buckets(spark))
        block_ids = find_bucket_keys(spark, n_blocks) if n_blocks > 1 else [0]
        blocks = _build_block_layouts(
            lookup(rows, *hot_tables), fits_on, np.array(block_ids), n_tasks
        )
        drop_scratch_tables(movie_stats, *hot_tables)
        return cls(
            blocks, [movie_stats.metrics[name] for name in means], n_cells, n_tasks
        )

    @property
    def settings_at_once(self) -> int:
        """The number of configurations to fit concurrently."""
        return min(max(CELLS_AT_ONCE // (self.n_cells + 1), 1), MAX_CONCURRENT_ACTIONS)

    def fit(self, settings: FactorSettings) -> dict[str, Table]:
        """Run ALS and return ``user`` and ``item`` tables of rating count ``n`` and ``factors`` per id and ``fit``.

        An id appears only for the fits in which it has ratings.
        """
        with short_lived_shuffles(self.blocks["user"].df.sparkSession):
            return self._alternate(settings)

    def _alternate(self, settings: FactorSettings) -> dict[str, Table]:
        def to_rescaled_batch(
            kind: str, ids: np.ndarray, vectors: np.ndarray, n: np.ndarray
        ) -> pa.RecordBatch:
            return _to_factor_batch(
                ids, vectors * math.sqrt(balanced.l2(kind) / settings.l2(kind)), n, kind
            )

        def apply_half_pass(
            half_pass: int, messages: DataFrame, is_checkpoint: bool = False
        ) -> DataFrame:
            kind = ENTITY_KINDS[half_pass % 2]
            is_last = half_pass == 2 * settings.passes
            l1 = balanced.l1(kind) * min(
                half_pass / max(2 * settings.passes - 2, 1) / _LASSO_WARMUP_FRACTION, 1
            )

            def solve_block(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                block_id, block, accumulator = _read_block_inputs(batches)
                vectors, n = block.solve(
                    accumulator, len(means), settings.dims, balanced.l2(kind), l1
                )
                if is_last:
                    yield to_rescaled_batch(kind, block.ids, vectors, n)
                elif is_checkpoint:
                    yield from _to_solution_batches(block, vectors, n, block_id)
                else:
                    yield from _to_message_batches(block.letters(vectors), block_id)

            schema = (
                _FACTOR_SCHEMA.format(kind)
                if is_last
                else _SOLUTION_SCHEMA if is_checkpoint else _MESSAGE_SCHEMA
            )
            return self._deliver(kind, messages).applyInArrow(solve_block, schema)

        def emit_initial_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, layout in zip(
                    batch["block"].to_pylist(), batch["layout"], strict=True
                ):
                    block = _deserialize_block(layout.as_py())
                    yield from _to_message_batches(
                        block.letters(
                            init_vectors(block.ids, means, settings, _INIT_NOISE)
                        ),
                        block_id,
                    )

        def extract_movie_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, vectors, n, _ in map(
                    pickle.loads, batch["solution"].drop_null().to_pylist()
                ):
                    yield to_rescaled_batch("item", ids, vectors, n)

        means, balanced = self.means, settings.balanced()
        checkpoint_interval = 1 if self.n_cells > LARGE_CELLS else PASSES_PER_TABLE
        # Solve users last so that their vectors exactly match the fold-in result.
        users = self.blocks["user"].df.mapInArrow(
            emit_initial_messages, _MESSAGE_SCHEMA
        )
        old_checkpoints = []
        for pass_number in range(1, settings.passes + 1):
            is_checkpoint = (
                pass_number % checkpoint_interval == 0 or pass_number == settings.passes
            )
            movies = apply_half_pass(2 * pass_number - 1, users, is_checkpoint)
            if is_checkpoint:
                checkpoint = store(movies, "sender")
                drop_scratch_tables(*old_checkpoints)
                movies = checkpoint.df.mapInArrow(_expand_to_messages, _MESSAGE_SCHEMA)
                old_checkpoints = [checkpoint]
            users = apply_half_pass(2 * pass_number, movies)
        factor_dfs = users, checkpoint.df.select("solution").mapInArrow(
            extract_movie_factors, _FACTOR_SCHEMA.format("item")
        )
        store_actions = [partial(store, df, df.columns[:2]) for df in factor_dfs]
        vectors = dict(
            zip(
                ENTITY_KINDS,
                run_concurrently(users.sparkSession, *store_actions),
                strict=True,
            )
        )
        drop_scratch_tables(*old_checkpoints)
        return vectors

    def _deliver(self, kind: str, messages: DataFrame) -> GroupedData:
        """Group each block's layout with its incoming messages."""
        with_layouts = partial(
            self.blocks[kind].df.unionByName, allowMissingColumns=True
        )
        if self.n_tasks == 1:
            return with_layouts(messages).repartition(1).groupBy("block")
        return with_layouts(messages.repartition(self.n_tasks, "block")).groupBy(
            "block"
        )

    def model(self, settings: FactorSettings) -> FactorModel:
        """Fit and return a model. The matrix must have been built for a single fit."""
        fitted = self.fit(settings)
        vectors = {
            kind: fitted[kind].keyed_by(f"{kind}_id").select("n", "factors")
            for kind in ENTITY_KINDS
        }
        return FactorModel(settings, self.means[0], vectors)


def fit_factors(
    rows: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Fit a factor vector for every user and movie in ``rows``. Repeated pairs are not deduplicated.

    Delegates to :mod:`starcast.models.factor_descent` if a learning rate is set.
    """
    if settings.learning_rate:
        return descend_factors(rows, settings)
    matrix = RatingMatrix.of(rows)
    model = matrix.model(settings)
    drop_scratch_tables(*matrix.blocks.values())
    return model


def _build_block_layouts(
    rows: DataFrame, fits_on: Sequence[str], block_ids: np.ndarray, n_tasks: int
) -> dict[str, Table]:
    """Build the user and item layout tables, with one row per block. The ``block_ids`` hash to different tasks."""
    predicates = {f"fit_{fit}": predicate for fit, predicate in enumerate(fits_on)}

    def partition_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _RATINGS_PER_CHUNK):
            size_diff = np.asarray(batch["lead"])
            ratings = np.asarray(batch["rating"])
            fit_mask = np.column_stack([np.asarray(batch[name]) for name in predicates])
            for kind, kind_size_diff in zip(
                ENTITY_KINDS, (size_diff, -size_diff), strict=True
            ):
                ids = np.asarray(batch[f"{kind}_id"])
                partners = np.asarray(batch[f"{OPPOSITE_KIND[kind]}_id"])
                blocks, payloads = zip(
                    *partition_cells(
                        ids, partners, kind_size_diff, ratings, fit_mask, block_ids
                    ),
                    strict=True,
                )
                columns = [
                    np.array(blocks, np.int32),
                    [kind] * len(blocks),
                    list(payloads),
                ]
                yield pa.record_batch(columns, ["block", "kind", "parcel"])

    def build_layout_row(group: pa.Table) -> pa.Table:
        row = {"block": group["block"][:1]}
        for kind in ENTITY_KINDS:
            payloads = (
                group["parcel"].filter(np.asarray(group["kind"]) == kind).to_pylist()
            )
            layout = pickle.dumps(astuple(Block.of(payloads))) if payloads else None
            row[f"{kind}_layout"] = pa.array([layout], pa.binary())
        return pa.table(row)

    ratings_df = rows.selectExpr(
        *[f"bigint({kind}_id) AS {kind}_id" for kind in ENTITY_KINDS],
        "double(rating) AS rating",
        "coalesce(user_size, 0) - coalesce(item_size, 0) AS lead",
        *[
            f"coalesce({predicate}, false) AS {name}"
            for name, predicate in predicates.items()
        ],
    )
    payloads_df = ratings_df.mapInArrow(
        partition_ratings, "block int, kind string, parcel binary"
    ).repartition(n_tasks, "block")
    layouts_df = payloads_df.groupBy("block").applyInArrow(
        build_layout_row, "block int, user_layout binary, item_layout binary"
    )
    table = (
        materialize_copartitioned(layouts_df, "block", n_tasks)
        if n_tasks > 1
        else store(layouts_df, "block")
    )
    return {
        kind: table.select(F.col(f"{kind}_layout").alias("layout")).where(
            "layout IS NOT NULL"
        )
        for kind in ENTITY_KINDS
    }


def _deserialize_block(layout: bytes) -> Block:
    ids, local_cells, routes, hot_partner_cells, hot_partner_routes = pickle.loads(
        layout
    )
    return Block(
        ids, Cells(*local_cells), routes, Cells(*hot_partner_cells), hot_partner_routes
    )


def _read_block_inputs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, Block, MessageAccumulator]:
    """Read a block's id, layout and incoming messages. Layout and message rows may arrive in any order."""
    accumulator = MessageAccumulator()
    for batch in batches:
        for row in batch.to_pylist():
            if row["layout"]:
                block_id = row["block"]
                block = _deserialize_block(row["layout"])
            else:
                accumulator.take(row["sender"], row["vectors"], row["ids"], row["sums"])
    return block_id, block, accumulator


def _to_message_batches(
    chunks: Iterable[list[BlockMessage]], sender: int
) -> Iterator[pa.RecordBatch]:
    for chunk in filter(None, chunks):
        blocks, *payload_columns = map(list, zip(*chunk, strict=True))
        columns = [np.array(blocks, np.int32), *payload_columns, [sender] * len(chunk)]
        yield pa.record_batch(columns, ["block", "vectors", "ids", "sums", "sender"])


def _to_solution_batches(
    block: Block, vectors: np.ndarray, n: np.ndarray, sender: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's solution, with one copy of each vector, and its partial-sum messages to hot partners."""
    (placeholder,) = _to_message_batches([[(sender, b"", b"", b"")]], sender)
    yield placeholder.append_column(
        "solution", pa.array([pickle.dumps((block.ids, vectors, n, block.routes))])
    )
    for sums in _to_message_batches(block.sum_letters(vectors), sender):
        yield sums.append_column("solution", pa.nulls(len(sums), pa.binary()))


def _expand_to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand the output of :func:`_to_solution_batches` into message batches."""
    for batch in batches:
        yield batch.filter(batch["solution"].is_null()).drop_columns("solution")
        for row in batch.filter(batch["solution"].is_valid()).to_pylist():
            _, vectors, _, routes = pickle.loads(row["solution"])
            yield from _to_message_batches(
                [build_vector_messages(routes, vectors)], row["sender"]
            )


def _to_factor_batch(
    ids: np.ndarray, vectors: np.ndarray, n: np.ndarray, kind: str
) -> pa.RecordBatch:
    index, fit = np.nonzero(n)
    columns = (
        ids[index],
        fit.astype(np.int32),
        n[index, fit].astype(np.int64),
        from_matrix(vectors[index, fit]),
    )
    return pa.record_batch(list(columns), [f"{kind}_id", "fit", "n", "factors"])
