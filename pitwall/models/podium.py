"""Podium probability for each entrant, predicted from pre-race features.

The model is additive in log-odds: a term for grid position, plus offsets for team, driver and
circuit, the last split by whether the entry starts in the top three. The offset tables are fitted
stagewise, each to the residuals of the previous ones. They are ordinary tables, so the model scales
to any number of drivers, and sums use fixed-point millionths, so training is deterministic.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import with_columns, summarise
from pitwall.sources.store import Snapshot, Store
from pitwall.warehouse.schema import FACT_KEY
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)

BASE_RATE_TABLE = "podium_base_rate"
GRID_ODDS_TABLE = "podium_odds_by_grid"
# Join keys for each offset table, in fitting order.
OFFSET_TABLES = {
    "podium_offset_by_team": ["team_id"],
    "podium_offset_by_driver": ["driver_id"],
    "podium_offset_by_circuit": ["circuit_id", "starts_in_front"],
}
# Pseudo-count used to smooth each grid position towards the base rate.
GRID_PRIOR_ENTRIES = 2
# The precision of the normal prior that shrinks offsets towards 0, and the largest absolute offset.
OFFSET_PENALTY = 4
MAX_OFFSET = 3
# Half-life of the exponential decay that down-weights older seasons when fitting offsets.
HALF_LIFE_YEARS = 5


class EvaluationMetrics(NamedTuple):
    """Mean squared errors of the model and of a baseline that predicts the training podium rate."""

    model: float | None
    baseline: float | None


def get_labelled_entries(star: Star) -> DataFrame:
    """Return facts with a season, a grid position and a known finish, labelled with ``podium``."""
    valid_entries = star.facts_of(None).filter("grid > 0 AND finish IS NOT NULL")
    return valid_entries.selectExpr(
        *FACT_KEY, "team_id", "circuit_id", "season", "grid", "finish <= 3 AS podium"
    )


def train(entries: DataFrame, store: Store) -> Snapshot:
    """Fit and store the model. ``entries``, from ``get_labelled_entries``, is read repeatedly."""
    transaction = store.begin()
    base_rate = summarise(
        entries,
        share="try_divide(count_if(podium), count(*))",
        prior="(count_if(podium) + 1) / (count(*) + 2)",
        latest="max(season)",
    )
    transaction.replace(BASE_RATE_TABLE, base_rate)

    positives = f"count_if(podium) + {GRID_PRIOR_ENTRIES} * max(prior)"
    negatives = f"count_if(NOT podium) + {GRID_PRIOR_ENTRIES} * (1 - max(prior))"
    with_prior = join_group_summary(entries, transaction.table(BASE_RATE_TABLE), ())
    grid_odds = summarise(
        with_prior, ["grid"], log_odds=f"ln(({positives}) / ({negatives}))"
    )
    transaction.replace(GRID_ODDS_TABLE, grid_odds)

    fitted_tables = []
    weight = f"pow(0.5, (double(latest) - season) / {HALF_LIFE_YEARS})"
    gradient = _exact_sum(f"{weight} * (int(podium) - probability)")
    hessian = _exact_sum(f"{weight} * probability * (1 - probability)")
    newton_step = f"{gradient} / ({hessian} + {OFFSET_PENALTY})"
    offset = f"greatest(least({newton_step}, {MAX_OFFSET}), -{MAX_OFFSET})"
    for name, keys in OFFSET_TABLES.items():
        transaction.replace(
            name,
            summarise(
                _predict(entries, transaction, fitted_tables), keys, shift=offset
            ),
        )
        fitted_tables.append(name)
    return transaction.commit()


def score(entries: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``probability`` and the training podium ``share``. An untrained model returns no rows.

    Entries need a grid position, team, driver and circuit. Any outcome columns are ignored.
    """
    scored = _predict(entries, model, OFFSET_TABLES).dropna(subset="share")
    return scored.select(*entries.columns, "probability", "share")


def evaluate(scored: DataFrame) -> EvaluationMetrics:
    """Log and return the mean squared errors on scored entries whose outcome is known."""
    errors = summarise(
        scored,
        model="avg(pow(probability - int(podium), 2))",
        baseline="avg(pow(share - int(podium), 2))",
    ).first()
    log.info("Mean squared error of the podium model: %s; of the baseline: %s", *errors)
    return EvaluationMetrics(*errors)


def _predict(
    entries: DataFrame, model: Snapshot, offset_tables: Iterable[str]
) -> DataFrame:
    predictions = with_columns(
        join_group_summary(
            entries.join(model.table(GRID_ODDS_TABLE), "grid", "left"),
            model.table(BASE_RATE_TABLE),
            (),
        ),
        log_odds="coalesce(log_odds, ln(prior / (1 - prior)))",
        starts_in_front="grid <= 3",
    )
    for name in offset_tables:
        with_offset = predictions.join(model.table(name), OFFSET_TABLES[name], "left")
        predictions = with_columns(
            with_offset, log_odds="log_odds + coalesce(shift, 0)"
        ).drop("shift")
    return with_columns(predictions, probability="1 / (1 + exp(-log_odds))")


def _exact_sum(expr: str) -> str:
    return f"(sum(bigint(rint({expr} * 1e6))) / 1e6)"
