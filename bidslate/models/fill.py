"""An additive logistic model of auction fill probability.

The model is a table with one log-odds effect per factor value. Site and placement cardinality grows with the
logs, so the model is fitted with aggregations and applied with joins, and never has to fit in one process's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import COHORT, COUNTRY, DEVICE, DOMAIN, RTT
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    join_null_safe,
    union_all,
)
from bidslate.sources.warehouse import materialize

CELL_KEY = (*COHORT, "placement_id")

# Fitted in this order, each on the residuals of the preceding factors.
FACTORS = (
    (DEVICE,),
    (COUNTRY,),
    (DEVICE, RTT),
    (COUNTRY, DEVICE),
    (DOMAIN,),
    ("placement_id",),
)

_MAX_STEP = 4
_MAX_LOG_ODDS = 20
_PROBABILITY = (
    f"1 / (1 + exp(-greatest(-{_MAX_LOG_ODDS}D, least({_MAX_LOG_ODDS}D, log_odds))))"
)


def fit(cells: DataFrame) -> DataFrame:
    """Fit the `effect` of every `factor` and `value` from cells with `auction_count` and `filled_count`.

    The first factor uses its smoothed log-odds. Each later factor takes one Newton step, shrunk under a normal prior
    whose variance is estimated from that factor, so a factor that explains no more than noise gets no effect.
    """
    base_factor, *other_factors = FACTORS
    log_odds = "ln((sum(filled_count) + 1) / (sum(auction_count - filled_count) + 1)) AS effect"
    effects = [
        materialize(
            aggregate(
                cells,
                [
                    f"{_factor_name_sql(base_factor)} AS factor",
                    f"{_factor_value_sql(base_factor)} AS value",
                ],
                log_odds,
            )
        )
    ]
    cells = _add_effect(with_sql_columns(cells, log_odds="0D"), effects[0], base_factor)
    for factor in other_factors:
        residuals = aggregate(
            with_sql_columns(cells, p=_PROBABILITY),
            [f"{_factor_value_sql(factor)} AS value"],
            "sum(filled_count - auction_count * p) AS gradient",
            "sum(auction_count * p * (1 - p)) AS curvature",
        )
        excess_chi_square = "sum(gradient * gradient / curvature - 1)"
        variance = residuals.selectExpr(
            f"greatest(try_divide({excess_chi_square}, sum(curvature)), 0D)"
        )
        newton_step = "gradient * variance / (1 + curvature * variance)"
        factor_effects = residuals.withColumn("variance", variance.scalar()).selectExpr(
            f"{_factor_name_sql(factor)} AS factor",
            "value",
            f"greatest(-{_MAX_STEP}D, least({_MAX_STEP}D, {newton_step})) AS effect",
        )
        effects.append(materialize(factor_effects.filter("effect != 0")))
        cells = _add_effect(cells, effects[-1], factor)
    return union_all(effects)


def predict(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Add `fill_probability`. Factor values not seen in training have no effect."""
    scored = with_sql_columns(cells, log_odds="0D")
    for factor in FACTORS:
        scored = _add_effect(scored, model, factor)
    return scored.selectExpr(*cells.columns, f"{_PROBABILITY} AS fill_probability")


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return mean log loss per auction for the model and a baseline: the smoothed training rate by country and device."""
    baseline_rates = aggregate(
        training,
        [COUNTRY, DEVICE],
        "(sum(filled_count) + 1) / (sum(auction_count) + 2) AS rate",
    )

    def log_loss_sql(p: str) -> str:
        return f"-sum(filled_count * ln({p}) + (auction_count - filled_count) * ln(1 - {p})) / sum(auction_count)"

    return join_null_safe(
        predictions, baseline_rates, [COUNTRY, DEVICE], "left"
    ).selectExpr(
        "sum(auction_count) AS auction_count",
        f"{log_loss_sql('fill_probability')} AS log_loss",
        f"{log_loss_sql('coalesce(rate, 0.5D)')} AS baseline_log_loss",
    )


def _factor_name_sql(factor: Sequence[str]) -> str:
    return f"'{'+'.join(factor)}'"


def _factor_value_sql(factor: Sequence[str]) -> str:
    return f"array({', '.join(factor)})"


def _add_effect(cells: DataFrame, model: DataFrame, factor: Sequence[str]) -> DataFrame:
    effects = model.filter(f"factor = {_factor_name_sql(factor)}").selectExpr(
        "value", "effect"
    )
    joined = with_sql_columns(cells, value=_factor_value_sql(factor)).join(
        effects, "value", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (value, effect, log_odds)",
        "log_odds + coalesce(effect, 0D) AS log_odds",
    )
