"""Fit and score a grid of bias models together.

Parameter sweeps compare variants that differ in their shrinkage, terms or training rows.
All of them share four passes over the ratings. A term's table holds, per key, one array with
the row counts and residual sums that the variants need, and an effect is a sum divided by a count. Ratings
are therefore joined once regardless of grid size, and shared aggregates are computed once:
101 shrinkage values need only two numbers per movie.

On large inputs the user table would be too big to materialize, so its sums are recomputed in each pass,
co-located with the ratings that need them; see :mod:`starcast.operators.block_totals`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.statistics import double
from starcast.functions.vectors import build_vector
from starcast.models.bias import TERM_KEYS, with_day
from starcast.operators.block_totals import BlockTotals, estimate_block_count
from starcast.operators.lookup import fits_broadcast, lookup
from starcast.operators.reports import constant_rows
from starcast.settings import SHRINKAGE
from starcast.sources.catalog import materialize_clustered
from starcast.sources.tables import Table, store

# Maximum number of sum expressions (lanes) per aggregation; more are split into bands of this width.
# Much wider generated code is slow to compile and warm up, and much narrower bands multiply groups.
MAX_LANES = 16
# A row's membership in the training subsets is stored in a single integer bitmask.
MAX_SUBSETS = 63
# Up to this many ratings, the user sums are materialized like those of the other terms.
SMALL_INPUT_ROWS = 1_000_000

_LABEL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


class Penalty(NamedTuple):
    """Regularisation of an effect: ``l1`` soft-thresholds its residual sum and ``lam`` is added to its row count."""

    lam: float = 0.0
    l1: float = 0.0


def ridge(
    lam: float = SHRINKAGE, terms: Sequence[str] = tuple(TERM_KEYS)
) -> dict[str, Penalty]:
    """Return L2 penalties for ``terms``, equivalent to ``lam`` extra zero-residual rows per key."""
    return dict.fromkeys(terms, Penalty(lam=lam))


def lasso(l1: float, terms: Sequence[str]) -> dict[str, Penalty]:
    """Return L1 penalties for ``terms``, which soft-threshold residual sums by ``l1`` to zero out weak effects."""
    return dict.fromkeys(terms, Penalty(l1=l1))


@dataclass(frozen=True)
class Variant:
    """One model configuration in a grid.

    Attributes:
        labels: The columns that identify it in a report.
        terms: The terms it uses, with the penalty for each.
        fits_on: A SQL predicate that selects its training rows.
    """

    labels: Mapping[str, Any]
    terms: Mapping[str, Penalty]
    fits_on: str = "true"


class _EffectSlots(NamedTuple):
    """Indices of a variant's row count and residual sum in a term's array; -1 reads as null."""

    n_at: int
    sum_at: int
    penalty: Penalty


class _PartialFit(NamedTuple):
    """A variant's state after the terms fitted so far. Variants with equal fits have equal residuals."""

    subset: int
    mu: float | None
    effects: tuple[_EffectSlots, ...] = ()


@dataclass(frozen=True)
class BiasGrid:
    """Fitted variants and their shared per-term tables of counts and sums."""

    variants: Sequence[Variant]
    subset_sizes: Mapping[str, int]
    fits: Sequence[_PartialFit]
    sums: Mapping[str, Table | BlockTotals]

    def score(self, rows: DataFrame, variants: Column | None = None) -> DataFrame:
        """Return one scored row per input row and ``variant``, to be aggregated by :meth:`report`.

        Adds ``prediction``, ``is_cold`` if the user or movie is absent from the variant's training rows,
        and ``is_fitted`` if the row matches the variant's ``fits_on``. ``variants`` optionally restricts
        which variants each row is scored with.
        """
        joined_df = _join_term_sums(with_day(rows), self.sums)
        cold_conditions = [
            f"{_count_sql(self.fits, 'variant', term)} IS NULL"
            for term in ("item", "user")
        ]
        return self._per_variant(
            _with_subset_mask(joined_df, list(self.subset_sizes)), variants
        ).selectExpr(
            "*",
            f"{_in_subset_sql(self.fits, 'variant')} AS is_fitted",
            f"{' OR '.join(cold_conditions)} AS is_cold",
            f"{_prediction_sql(self.fits, 'variant')} AS prediction",
        )

    def effects(self, term: str) -> DataFrame:
        """Return the row count ``n`` and ``effect`` of a term for each key and ``variant``."""
        return self._per_variant(self.sums[term].df).selectExpr(
            TERM_KEYS[term],
            "variant",
            f"bigint({_count_sql(self.fits, 'variant', term)}) AS n",
            f"{_effect(self.fits, 'variant', term)} AS effect",
        )

    def only_labels(self, labels: Table) -> BiasGrid:
        """Return a copy of the grid with genre effects restricted to ``labels``."""
        genres = self.sums["genres"]
        filtered_genres = replace(
            genres, df=lookup(genres.df, labels.select(), how="semi")
        )
        return replace(self, sums={**self.sums, "genres": filtered_genres})

    def report(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Return one row per variant with its labels, ``n_train``, and ``metrics`` aggregated over ``rows``.

        A variant without rows is kept, with counts of 0.
        """
        label_fields = [
            f"{name} {_LABEL_TYPES[type(v)]}"
            for name, v in self.variants[0].labels.items()
        ]
        variants_df = constant_rows(
            rows.sparkSession,
            [
                (i, *variant.labels.values(), self.subset_sizes[variant.fits_on])
                for i, variant in enumerate(self.variants)
            ],
            ", ".join(["variant int", *label_fields, "n_train bigint"]),
        )
        metrics_df = rows.groupBy("variant").agg(
            *[m.alias(name) for name, m in metrics.items()]
        )
        count_columns = [name for name, dtype in metrics_df.dtypes if dtype == "bigint"]
        return (
            variants_df.join(metrics_df, "variant", "left")
            .fillna(0, count_columns)
            .drop("variant")
        )

    def _per_variant(self, df: DataFrame, variants: Column | None = None) -> DataFrame:
        all_variants = F.expr(f"sequence(0, {len(self.fits) - 1})")
        return df.withColumn(
            "variant", F.explode(all_variants if variants is None else variants)
        )


def fit_grid(rows: DataFrame, variants: Sequence[Variant]) -> BiasGrid:
    """Fit all variants, each with its terms in the order movie, user, day, genres."""
    subsets = list(dict.fromkeys(variant.fits_on for variant in variants))
    if len(subsets) > MAX_SUBSETS:
        raise ValueError(
            f"A grid can be fitted on at most {MAX_SUBSETS} different sets of rows"
        )
    sizes, means = _sizes_and_means(rows, subsets)
    fits = [
        _PartialFit(subsets.index(variant.fits_on), means[variant.fits_on])
        for variant in variants
    ]

    rows = _with_subset_mask(with_day(rows), subsets).select(
        "row_id", *TERM_KEYS.values(), "rating", "subsets"
    )
    sums: dict[str, Table | BlockTotals] = {}
    n_rows, grouped = max(sizes.values()), None
    for term in _terms_to_fit(variants):
        if term == "day":
            aggregates, grouped = _aggregate_by_day_and_label(rows, sums, fits)
        if grouped:
            rows = aggregates[term]
        counted, summed, fits = _add_term(
            fits, [variant.terms.get(term) for variant in variants]
        )
        key = TERM_KEYS[term]
        width = len(counted + summed)
        if term == "user" and n_rows > SMALL_INPUT_ROWS:
            aggregate_fn = partial(_count_and_sum, counted=counted, summed=summed)
            sums[term] = BlockTotals(
                rows,
                key,
                sums["item"],
                aggregate_fn,
                estimate_block_count(rows, key, width),
            )
            continue
        if term == "user":
            rows = _pre_shuffle(
                rows, sums["item"], n_rows, is_wide=width > 2 * MAX_LANES
            )
        sums[term] = store(
            _count_and_sum(
                _join_term_sums(rows, sums), [key], counted, summed, grouped
            ),
            key,
        )
    return BiasGrid(variants, sizes, fits, sums)


def _join_term_sums(
    rows: DataFrame, sums: Mapping[str, Table | BlockTotals]
) -> DataFrame:
    """Join the sums of each term whose join key is in ``rows``, skipping those already joined."""
    joinable = {
        TERM_KEYS[term]: table
        for term, table in sums.items()
        if TERM_KEYS[term] in rows.columns
    }
    pending = {
        key: table
        for key, table in joinable.items()
        if f"{key}_sums" not in rows.columns
    }
    join_fn = (
        pending.pop("user_id").attach
        if isinstance(pending.get("user_id"), BlockTotals)
        else lookup
    )
    return join_fn(rows, *pending.values())


def _aggregate_by_day_and_label(
    rows: DataFrame, sums: Mapping[str, Table | BlockTotals], fits: list[_PartialFit]
) -> tuple[dict[str, DataFrame], dict[_PartialFit, int]]:
    """Return pre-aggregated ``group_sums`` for the day and genre terms, and the index of each fit's residual sum.

    Residuals are summed per day and per label in one pass, so ratings are joined to the user sums only once. A task
    has nearly as many (day, label) pairs as ratings, so pairs are only counted, in order to subtract the day effects.
    """
    counted, summed, _ = _add_term(fits, [Penalty()] * len(fits))
    keys = {
        "day": F.expr("if(is_day, day, NULL)"),
        "genres": F.expr("if(is_day, NULL, genres)"),
    }
    exploded_df = (
        _join_term_sums(rows, sums)
        .withColumn("is_day", F.explode(F.lit([True, False])))
        .withColumns(keys)
    )
    totals_df = store(
        _count_and_sum(exploded_df, [*keys, "is_day"], counted, summed).toDF(
            *keys, "is_day", "group_sums"
        )
    ).df

    only_sums = F.expr(
        f"transform(group_sums, (value, place) -> if(place < {len(counted)}, value * 0, value))"
    )
    count_exprs = [
        f"if({_in_subset_sql([fit], '0')}, double(count), NULL)" for fit in counted
    ]
    only_counts = build_vector([*count_exprs, *["0D"] * len(summed)]).alias(
        "group_sums"
    )
    pair_counts_df = store(rows.groupBy(*keys, "subsets").count()).df.select(
        *keys, only_counts
    )
    aggregates = {
        "day": totals_df.where("is_day"),
        "genres": pair_counts_df.union(
            totals_df.where("NOT is_day").select(*keys, only_sums)
        ),
    }
    return aggregates, {fit: i for i, fit in enumerate(summed, len(counted))}


def _sizes_and_means(
    rows: DataFrame, subsets: list[str]
) -> tuple[dict[str, int], dict[str, float | None]]:
    sizes, means = rows.agg(
        build_vector(f"count_if({predicate})" for predicate in subsets),
        build_vector(
            f"avg(rating) FILTER (WHERE {predicate})" for predicate in subsets
        ),
    ).first()
    return dict(zip(subsets, sizes, strict=True)), dict(
        zip(subsets, means, strict=True)
    )


def _terms_to_fit(variants: Sequence[Variant]) -> list[str]:
    """Return all terms up to the last one in use. Movies and users are always counted to detect cold-start rows."""
    terms = list(TERM_KEYS)
    used_terms = {"user"}.union(*[variant.terms for variant in variants])
    return terms[: max(map(terms.index, used_terms)) + 1]


def _add_term(
    fits: list[_PartialFit], penalties: list[Penalty | None]
) -> tuple[list[_PartialFit], list[_PartialFit], list[_PartialFit]]:
    """Lay out the next term's array: a row count per subset, then each distinct residual sum.

    Returns:
        The fits whose rows are counted, those whose residuals are summed, and all fits with the term added.
    """
    counted = list({fit.subset: fit for fit in fits}.values())
    summed = list(
        dict.fromkeys(
            fit for fit, penalty in zip(fits, penalties, strict=True) if penalty
        )
    )
    extended_fits = []
    for fit, penalty in zip(fits, penalties, strict=True):
        sum_idx = len(counted) + summed.index(fit) if penalty else -1
        effect = _EffectSlots(fit.subset, sum_idx, penalty or Penalty())
        extended_fits.append(fit._replace(effects=(*fit.effects, effect)))
    return counted, summed, extended_fits


def _pre_shuffle(
    rows: DataFrame, items: Table, n_rows: int, is_wide: bool
) -> DataFrame:
    """Materialize the shuffles that all later passes reuse.

    The movie sums are pre-joined if they cannot be broadcast. A wide grid also clusters the rows by
    user, which is cheaper than shuffling a long array of partial sums for every task that a user
    appears in. No further shuffle by user is needed unless a user is a hot key and must be split.
    """
    if not fits_broadcast(items):
        rows = store(lookup(rows, items)).df
    return materialize_clustered(rows, "user_id", n_rows) if is_wide else rows


def _count_and_sum(
    rows: DataFrame,
    key: list[str],
    counted: list[_PartialFit],
    summed: list[_PartialFit],
    grouped: dict[_PartialFit, int] | None = None,
) -> DataFrame:
    """Aggregate one array per key: the row counts of ``counted``, then the residual sums of ``summed``.

    ``rows`` holds ratings or, if the ``grouped`` indices are given, aggregates from :func:`_aggregate_by_day_and_label`.
    """
    entries = [(fit, "true") for fit in counted] + [(fit, "false") for fit in summed]
    n_bands = math.ceil(len(entries) / MAX_LANES)
    n_lanes = math.ceil(len(entries) / n_bands)
    entries += entries[-1:] * (n_bands * n_lanes - len(entries))

    def build_lane_sql(lane_idx: int) -> str:
        fits, is_count = zip(*entries[lane_idx::n_lanes], strict=True)
        if grouped:
            n = f"get(group_sums, {_select_constant_sql([fit.subset for fit in fits], 'band')})"
            sum_idx = _select_constant_sql(
                [grouped[fit._replace(effects=fit.effects[:2])] for fit in fits], "band"
            )
            day_effect = (
                f"coalesce({_effect(fits, 'band', 'day')}, 0D)"
                if len(fits[0].effects) > 2
                else "0D"
            )
            return f"sum(if({_select_constant_sql(is_count, 'band')}, {n}, get(group_sums, {sum_idx}) - {n} * {day_effect}))"
        residual = (
            f"rating - ({_prediction_sql(fits, 'band')})"
            if fits[0].effects
            else "rating"
        )
        value = f"if({_select_constant_sql(is_count, 'band')}, 1D, {residual})"
        return f"sum(if({_in_subset_sql(fits, 'band')}, {value}, NULL))"

    sums_col = f"{key[0]}_sums"
    lanes = build_vector(map(build_lane_sql, range(n_lanes))).alias(sums_col)
    if n_bands == 1:
        return rows.groupBy(*key).agg(lanes)
    banded_df = rows.withColumn("band", F.expr(f"explode(sequence(0, {n_bands - 1}))"))
    merged_bands = F.expr(
        f"flatten(sort_array(collect_list(struct(band, {sums_col}))).{sums_col})"
    )
    return (
        banded_df.groupBy(*key, "band")
        .agg(lanes)
        .groupBy(*key)
        .agg(merged_bands.alias(sums_col))
    )


def _with_subset_mask(rows: DataFrame, subsets: Sequence[str]) -> DataFrame:
    bits = [f"if({predicate}, {1 << i}L, 0L)" for i, predicate in enumerate(subsets)]
    return rows.withColumn("subsets", F.expr(" + ".join(bits)))


# The helpers below build SQL for the fit selected by the integer column ``index_col``. Spark
# parses a SQL string in one JVM call, whereas building Column objects would take thousands.


def _select_constant_sql(constants: Sequence[Any], index_col: str) -> str:
    literals = [str(constant) for constant in constants]
    return (
        literals[0]
        if len(set(literals)) == 1
        else f"get(array({', '.join(literals)}), {index_col})"
    )


def _in_subset_sql(fits: Sequence[_PartialFit], index_col: str) -> str:
    return f"(subsets & {_select_constant_sql([f'{1 << fit.subset}L' for fit in fits], index_col)}) != 0"


def _get_effect_slots(fits: Sequence[_PartialFit], term: str) -> list[_EffectSlots]:
    return [fit.effects[list(TERM_KEYS).index(term)] for fit in fits]


def _count_sql(fits: Sequence[_PartialFit], index_col: str, term: str) -> str:
    return f"get({TERM_KEYS[term]}_sums, {_select_constant_sql([e.n_at for e in _get_effect_slots(fits, term)], index_col)})"


def _effect(fits: Sequence[_PartialFit], index_col: str, term: str) -> str:
    effects = _get_effect_slots(fits, term)
    total = f"get({TERM_KEYS[term]}_sums, {_select_constant_sql([effect.sum_at for effect in effects], index_col)})"
    if term == "item":
        # The movie table stores sums of raw ratings, which compress far better than sums of residuals.
        total = f"({total} - {_count_sql(fits, index_col, term)} * {_select_constant_sql([double(fit.mu) for fit in fits], index_col)})"
    if any(effect.penalty.l1 for effect in effects):
        l1 = _select_constant_sql(
            [double(effect.penalty.l1) for effect in effects], index_col
        )
        total = f"sign({total}) * greatest(abs({total}) - {l1}, 0D)"
    lam = _select_constant_sql(
        [double(effect.penalty.lam) for effect in effects], index_col
    )
    return f"{total} / ({_count_sql(fits, index_col, term)} + {lam})"


def _prediction_sql(fits: Sequence[_PartialFit], index_col: str) -> str:
    terms = list(TERM_KEYS)[: len(fits[0].effects)]
    effect_exprs = [f"coalesce({_effect(fits, index_col, term)}, 0D)" for term in terms]
    return " + ".join(
        [
            _select_constant_sql([double(fit.mu) for fit in fits], index_col),
            *effect_exprs,
        ]
    )
