"""Sample a corpus to match target token shares across several dimensions, such as source, language and topic.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits one factor per value of each dimension.
A document's sampling probability is the product of its factors, capped at 1. Fitting only needs the cells of the
contingency table: the token totals for each combination of values.

Explicit targets map each dimension column to the weights of its values. The None key covers null and all unlisted
values; without it, those documents are never sampled. Targets derived from the corpus are DataFrames with one row
per value, including null, because a dimension's cardinality is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import all_of, any_of, case_when
from tracklake.llm.text import draw, word_count
from tracklake.logs import logger
from tracklake.operators.skew import with_group_aggregates
from tracklake.sources.scratch import materialize, materialize_with_metrics

Shares = Mapping[str, Mapping[str | None, float]]

# Keywords used to infer a topic for corpora without a topic column. The first matching topic is assigned.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "copyright"),
    "technical": ("http", "token", "password", "api_key"),
    "contact": ("@", "mailto:", "tel:"),
}

# Maximum cells to fit on the driver, which saves several jobs per sweep. Larger inputs use the same fit, distributed.
CELLS_ON_DRIVER = 200_000

_TOLERANCE = 1e-6
_MAX_SWEEPS = 1000
# Cap the factors, which would otherwise diverge for infeasible targets.
_MAX_FACTOR = 1e9
_UNMET_TARGETS_MESSAGE = (
    "the corpus cannot meet all target shares while keeping %g of its tokens"
)


@dataclass(frozen=True)
class Calibration:
    """Fitted factors and convergence status. The fit cannot converge if a target exceeds a value's available tokens."""

    factors: Shares
    converged: bool

    def probability(self) -> Column:
        """Return each row's sampling probability based on its dimension columns."""
        return F.least(
            F.lit(1.0),
            prod(
                _lookup_with_default(dim, factors)
                for dim, factors in self.factors.items()
            ),
        )


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `general` if none matches or the text is null."""
    cases = (
        (any_of(text.contains(word) for word in words), topic)
        for topic, words in keywords.items()
    )
    return case_when(cases).otherwise("general")


def plan_mix(
    docs: DataFrame,
    targets: Shares | None = None,
    keep_share: float = 0.5,
    topic: Column | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the per-row sampling plan: `doc_id`, `source`, `lang`, `topic`, `n_tokens`, `probability` and `sampled`.

    The expected sample size is `keep_share` of all tokens. Targets default to `tempered_targets`, the topic to
    `keyword_topic`, and the token count to the word count. Null and empty texts have zero weight and are sampled at
    the same rate as the rest of their cell. The random draw depends only on ID, text and `seed`, so duplicate rows
    are kept or dropped together.
    """
    return _assign_sample(docs, targets, keep_share, topic, tokens, seed).drop("row")


def mix(
    docs: DataFrame,
    targets: Shares | None = None,
    keep_share: float = 0.5,
    topic: Column | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mix` with all input columns. Rows are never oversampled to meet a target."""
    return (
        _assign_sample(docs, targets, keep_share, topic, tokens, seed)
        .filter("sampled")
        .select("row.*")
    )


def tempered_targets(
    cells: DataFrame,
    dimensions: Sequence[str],
    exponent: float = 0.5,
    max_boost: float = 1.5,
) -> dict[str, DataFrame]:
    """Derive targets by temperature-scaling the `n_tokens` shares, capping each at `max_boost` times its current value.

    Returns one DataFrame per dimension with the target `share` of every value, including null.
    """
    targets = {}
    for dim in dimensions:
        totals = cells.groupBy(dim).agg(F.sum(_tokens()).alias("n_tokens"))
        totals, metrics = materialize_with_metrics(totals, total=F.sum("n_tokens"))
        current_share = F.col("n_tokens") / (metrics["total"] or 1)
        target_share = _capped_shares(
            totals, current_share**exponent, max_boost * current_share
        )
        targets[dim] = totals.select(dim, target_share.alias("share"))
    return targets


def rake_cells(
    cells: DataFrame, targets: Mapping[str, DataFrame], keep_share: float
) -> DataFrame:
    """Return each cell's sampling `probability`. Like `rake`, but takes DataFrame targets as from `tempered_targets`.

    A corpus with no tokens is sampled uniformly.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be in (0, 1]")
    dimensions = list(targets)
    cell_totals = materialize(
        cells.groupBy(*dimensions).agg(F.sum(_tokens()).alias("n_tokens"))
    )
    for dim, shares in targets.items():
        cell_totals = _null_safe_join(
            cell_totals, shares.withColumnRenamed("share", f"share_{dim}"), [dim]
        )
    cell_totals, metrics = materialize_with_metrics(
        cell_totals, cells=F.count("*"), total=F.sum("n_tokens")
    )
    if not metrics["total"]:
        return cell_totals.select(
            *dimensions, F.lit(float(keep_share)).alias("probability")
        )
    fit = _fit_on_driver if metrics["cells"] <= CELLS_ON_DRIVER else _fit_in_tasks
    fitted, converged = fit(
        cell_totals,
        dimensions,
        keep_share * metrics["total"],
        keep_share ** (1 / len(dimensions)),
    )
    if not converged:
        logger.warning(_UNMET_TARGETS_MESSAGE, keep_share)
    return fitted


def rake(cells: DataFrame, targets: Shares, keep_share: float) -> Calibration:
    """Fit sampling factors to the `n_tokens` of `cells`, which may hold documents or pre-aggregated totals.

    The weight of a value with no tokens is redistributed to the others. Infeasible targets are approximated and a
    warning is logged.
    """
    if not 0 < keep_share <= 1 or any(
        weight < 0 for weights in targets.values() for weight in weights.values()
    ):
        raise ValueError(
            "keep_share must be in (0, 1], and weights must not be negative"
        )
    levels = {
        dim: [*(value for value in weights if value is not None), None]
        for dim, weights in targets.items()
    }
    code_cols = {
        dim: _lookup_with_default(dim, {value: i for i, value in enumerate(values)})
        for dim, values in levels.items()
    }
    totals = (
        cells.filter(F.col("n_tokens") > 0)
        .withColumns(code_cols)
        .groupBy(*code_cols)
        .sum("n_tokens")
        .collect()
    )
    *codes, tokens = np.array(sorted(totals), np.int64).reshape(-1, len(targets) + 1).T

    target_totals, factors = [], []
    for (dim, values), dim_codes in zip(levels.items(), codes):
        weights = np.array([targets[dim].get(value, 0.0) for value in values])
        effective_weights = weights * (
            np.bincount(dim_codes, minlength=len(values)) > 0
        )
        target_totals.append(
            keep_share
            * tokens.sum()
            * effective_weights
            / (effective_weights.sum() or 1)
        )
        factors.append((weights > 0) * keep_share ** (1 / len(targets)))
    converged = any(
        _run_raking_sweep(factors, codes, tokens, target_totals)
        for _ in range(_MAX_SWEEPS)
    )
    if not converged:
        logger.warning(_UNMET_TARGETS_MESSAGE, keep_share)
    fitted = {
        dim: dict(zip(values, dim_factors.tolist()))
        for (dim, values), dim_factors in zip(levels.items(), factors)
    }
    return Calibration(fitted, converged)


def _assign_sample(
    docs: DataFrame,
    targets: Shares | None,
    keep_share: float,
    topic: Column | None,
    tokens: Column | None,
    seed: int,
) -> DataFrame:
    dimensions = ["source", "lang", "topic"]
    annotated = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        "lang",
        (keyword_topic(F.col("text")) if topic is None else topic).alias("topic"),
        (word_count("text") if tokens is None else tokens.cast("bigint")).alias(
            "n_tokens"
        ),
    )
    cells = materialize(
        annotated.groupBy(*dimensions).agg(F.sum("n_tokens").alias("n_tokens"))
    )
    if targets:
        plan = annotated.withColumn(
            "probability", rake(cells, targets, keep_share).probability()
        )
    else:
        plan = _null_safe_join(
            annotated,
            rake_cells(cells, tempered_targets(cells, dimensions), keep_share),
            dimensions,
        )
    return plan.withColumn(
        "sampled", draw(f"mix {seed}", "row.doc_id", "row.text") < F.col("probability")
    )


def _fit_on_driver(
    cells: DataFrame, dimensions: list[str], kept: float, start: float
) -> tuple[DataFrame, bool]:
    """Fit factors initialized to `start` to a budget of `kept` tokens. Return (cell probabilities, converged)."""
    table = cells.toArrow().sort_by([(dim, "ascending") for dim in dimensions])
    codes = [
        table[dim].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for dim in dimensions
    ]
    first_indices = [np.unique(dim_codes, return_index=True)[1] for dim_codes in codes]
    target_totals = [
        kept * table[f"share_{dim}"].to_numpy()[idx]
        for dim, idx in zip(dimensions, first_indices)
    ]
    factors = [(target > 0) * start for target in target_totals]
    tokens = table["n_tokens"].to_numpy()
    converged = any(
        _run_raking_sweep(factors, codes, tokens, target_totals)
        for _ in range(_MAX_SWEEPS)
    )
    fitted = table.select(dimensions).append_column(
        "probability", pa.array(_sampling_probabilities(factors, codes))
    )
    return F.broadcast(cells.sparkSession.createDataFrame(fitted)), converged


def _fit_in_tasks(
    cells: DataFrame, dimensions: list[str], kept: float, start: float
) -> tuple[DataFrame, bool]:
    """Run a distributed version of `_fit_on_driver`. Factors are stored as columns, so no cells are collected."""
    target_totals = {dim: kept * F.col(f"share_{dim}") for dim in dimensions}
    cells = cells.withColumns(
        {
            f"factor_{dim}": F.when(target > 0, start).otherwise(0)
            for dim, target in target_totals.items()
        }
    )
    prob = F.least(F.lit(1.0), prod(F.col(f"factor_{dim}") for dim in dimensions))
    expected = F.col("expected")
    for _ in range(_MAX_SWEEPS):
        converged = True
        for dim, target in target_totals.items():
            # Wrap the keys in structs so that nulls compare equal.
            keyed = cells.withColumns(
                {"_value": F.struct(dim), "_cell": F.struct(*dimensions)}
            )
            aggregated = with_group_aggregates(
                keyed, ["_value"], "_cell", expected=(F.sum, prob * F.col("n_tokens"))
            )
            factor = F.col(f"factor_{dim}") * F.when(
                expected > 0, target / expected
            ).otherwise(1)
            within_tolerance = F.abs(expected - target) <= _TOLERANCE * target
            scaled = aggregated.withColumns(
                {
                    f"factor_{dim}": F.least(factor, F.lit(_MAX_FACTOR)),
                    "_met": within_tolerance,
                }
            )
            cells, metrics = materialize_with_metrics(
                scaled.drop("_value", "_cell", "expected"), met=F.every("_met")
            )
            converged &= metrics["met"]
        if converged:
            break
    return materialize(cells.select(*dimensions, prob.alias("probability"))), converged


def _run_raking_sweep(
    factors: list[np.ndarray],
    codes: list[np.ndarray],
    tokens: np.ndarray,
    target_totals: list[np.ndarray],
) -> bool:
    """Rescale each dimension's factors in place towards its targets. Return True if all targets were already met."""
    converged = True
    for dim_factors, dim_codes, target in zip(factors, codes, target_totals):
        expected = np.bincount(
            dim_codes, _sampling_probabilities(factors, codes) * tokens, len(target)
        )
        converged &= np.allclose(expected, target, rtol=_TOLERANCE)
        dim_factors[:] = np.minimum(
            dim_factors
            * np.divide(target, expected, out=np.ones(len(target)), where=expected > 0),
            _MAX_FACTOR,
        )
    return converged


def _sampling_probabilities(
    factors: list[np.ndarray], codes: list[np.ndarray]
) -> np.ndarray:
    return np.minimum(
        prod(dim_factors[dim_codes] for dim_factors, dim_codes in zip(factors, codes)),
        1,
    )


def _capped_shares(rows: DataFrame, weight: Column, max_share: Column) -> Column:
    """Return shares that sum to 1 over `rows`, proportional to `weight` but capped at `max_share`."""
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = scale * weight > max_share
        agg_exprs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_share)),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_share, uncapped_weight = rows.agg(*agg_exprs).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return F.least(scale * weight, max_share)
        scale = (1 - (capped_share or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _tokens() -> Column:
    """Return `n_tokens`, treating null and negative values as zero."""
    return F.greatest("n_tokens", F.lit(0))


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join `rows` with `lookup_df` on the `key` columns using null-safe equality."""
    aliases = {name: f"_{name}" for name in key}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), join_condition, "left"
    ).drop(*aliases.values())


def _lookup_with_default(column: str, mapping: Mapping[str | None, float]) -> Column:
    """Look up the column's value in `mapping`, falling back to the None entry."""
    literals = [
        F.lit(item)
        for entry in mapping.items()
        if entry[0] is not None
        for item in entry
    ]
    return (
        F.coalesce(F.create_map(*literals)[F.col(column)], F.lit(mapping[None]))
        if literals
        else F.lit(mapping[None])
    )
