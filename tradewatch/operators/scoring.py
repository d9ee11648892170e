"""Scoring trades by their Euclidean distance to the nearest centre, without leaving the JVM.

The one-hot part of a distance depends only on the trade's side and symbol, so it is worked out
once per label and looked up. The arithmetic per trade thus does not grow with the symbols.
Centres are looked up in the same way, which lets one expression serve any number of models.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tradewatch.functions.literals import nested_literal, number, label_index, text
from tradewatch.model import NUMERIC_FEATURES, Model
from tradewatch.operators.columns import compute_once
from tradewatch.operators.features import CATEGORIES, with_time_features

SCORE_COLUMNS = ("cluster", "anomaly_score", "anomaly_prediction")
MAX_MODEL_VALUES = 1_000_000


def explode_by_model(trades: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add `model`, a position in `models`, for every model that judges the trade.

    Models of single markets each get their own market's trades. Other models get all trades.
    """

    def judging(symbol: str | None) -> list[int]:
        return [
            place
            for place, model in enumerate(models)
            if model.symbol in (None, symbol)
        ]

    positions = nested_literal(judging(None), "array<int>")
    if markets := {
        model.symbol: judging(model.symbol) for model in models if model.symbol
    }:
        positions = f"coalesce({nested_literal(markets, 'map<string,array<int>>')}[symbol], {positions})"
    return trades.selectExpr("*", f"explode({positions}) AS model")


def _cluster_ids(models: Sequence[Model]) -> range:
    """The cluster numbers of the largest model. Smaller models have nulls for those they lack."""
    return range(max(len(model.centers) for model in models))


def _struct_of(names: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{name}: double" for name in names) + ">"


def _numeric_centers(models: Sequence[Model], choice: str) -> str:
    """The chosen model's centres without their slots: a struct of `price_c0`, `volume_c0`, ..."""
    names = [
        f"{name}_c{cluster}"
        for cluster in _cluster_ids(models)
        for name in NUMERIC_FEATURES
    ]
    values = [
        np.array(model.centers)[:, : len(NUMERIC_FEATURES)].flat for model in models
    ]
    table = nested_literal(
        [dict(zip(names, row)) for row in values], f"array<{_struct_of(names)}>"
    )
    return f"{table}[{choice}]"


def _label_costs(models: Sequence[Model], choice: str, category: str) -> str:
    """What the trade's side or symbol adds to each squared distance: a struct of `c0`, `c1`, ..."""
    names = [f"c{cluster}" for cluster in _cluster_ids(models)]
    known = sorted(
        {label for model in models for label in model.space.labels(category)}
    )
    costs = [
        [dict(zip(names, row)) for row in model.label_costs(category, [*known, None])]
        for model in models
    ]
    table = nested_literal(costs, f"array<array<{_struct_of(names)}>>")
    return f"{table}[{choice}][{label_index(category, known)}]"


def _scaled_feature(models: Sequence[Model], choice: str, name: str) -> str:
    """A numeric feature as the chosen model sees it."""
    if not any(model.space.is_scaled for model in models):
        return f"double({name})"
    slot = NUMERIC_FEATURES.index(name)
    scalings = [model.space.scaling() for model in models]
    shift = nested_literal([shifts[slot] for shifts, _ in scalings], "array<double>")
    factor = nested_literal([factors[slot] for _, factors in scalings], "array<double>")
    return f"({name} - {shift}[{choice}]) * {factor}[{choice}]"


def _squared_distance(cluster: int) -> str:
    squares = [
        f"pow(_{name} - _center.{name}_c{cluster}, 2D)" for name in NUMERIC_FEATURES
    ]
    return " + ".join(
        [*squares, *(f"_{category}.c{cluster}" for category in CATEGORIES)]
    )


def with_distance_metrics(
    trades: DataFrame, models: Sequence[Model], choice: str, /, **results: str
) -> DataFrame:
    """Add the nearest `cluster` and the `results`, which are expressions of squared distances.

    They may use `_d0`, `_d1` and so on for each centre, and `_least` for the nearest.
    """
    if (
        sum(len(model.centers) * model.space.width for model in models)
        > MAX_MODEL_VALUES
    ):
        raise ValueError(
            "These models are too large for one plan. Score with fewer at a time."
        )
    trades = with_time_features(trades)
    distances = {cluster: f"_d{cluster}" for cluster in _cluster_ids(models)}
    measured = (
        trades.selectExpr(
            "*",
            f"{_numeric_centers(models, choice)} AS _center",
            *(
                f"{_label_costs(models, choice, name)} AS _{name}"
                for name in CATEGORIES
            ),
            *(
                f"{_scaled_feature(models, choice, name)} AS _{name}"
                for name in NUMERIC_FEATURES
            ),
        )
        .selectExpr(
            "*", *(f"{_squared_distance(c)} AS {name}" for c, name in distances.items())
        )
        .selectExpr("*", f"least({', '.join(distances.values())}, NULL) AS _least")
    )
    matches = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in distances.items()
    )
    return compute_once(
        measured, trades.columns, cluster=f"CASE _least {matches} END", **results
    )


def with_nearest(
    trades: DataFrame,
    models: Sequence[Model],
    choice: str = "0",
    runner_up: bool = False,
) -> DataFrame:
    """Add the nearest `cluster` (ties go to the lowest) and the `squared_distance` to it.

    `choice` gives each row's position in `models`; where it is null, so are the results. With
    `runner_up`, `second_distance` is the squared distance to the second nearest centre.
    """
    results = {"squared_distance": "_least"}
    if runner_up:
        each = [f"_d{cluster}" for cluster in _cluster_ids(models)]
        ties = " + ".join(f"int({distance} <=> _least)" for distance in each)
        farther = ", ".join(
            f"IF({distance} > _least, {distance}, NULL)" for distance in each
        )
        results["second_distance"] = f"IF({ties} > 1, _least, least({farther}, NULL))"
    return with_distance_metrics(trades, models, choice, **results)


def is_anomaly(score: str, threshold: str) -> str:
    """The flag of a score: 1 from the threshold up, so that ties are flagged alike, else 0."""
    return f"int({score} >= {threshold})"


def score_with_selected_model(
    trades: DataFrame, models: Sequence[Model], choice: str
) -> DataFrame:
    """Add `cluster`, `anomaly_score` and `anomaly_prediction` under each row's own model."""
    thresholds = nested_literal([model.threshold for model in models], "array<double>")
    flagged = is_anomaly("sqrt(_least)", f"{thresholds}[{choice}]")
    return with_distance_metrics(
        trades, models, choice, anomaly_score="sqrt(_least)", anomaly_prediction=flagged
    )


def latest_model_index(models: Sequence[Model]) -> str:
    """The position of the last of `models` that judges the trade's market; null if none does."""
    cases = [
        f"WHEN {'true' if model.symbol is None else f'symbol = {text(model.symbol)}'} THEN {place}"
        for place, model in enumerate(models)
    ]
    return f"CASE {' '.join(reversed(cases))} END"


def score(trades: DataFrame, *models: Model) -> DataFrame:
    """Add the time features, `cluster`, `anomaly_score` and `anomaly_prediction`.

    Each trade is scored by its `own_model`. One whose market has no model stays, unscored.
    """
    return score_with_selected_model(trades, models, latest_model_index(models))


def score_with_all_models(trades: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each trade under every model that judges it; `model` tells which."""
    return score_with_selected_model(explode_by_model(trades, models), models, "model")


def score_as_of(trades: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each trade with the model saved last before it happened, and add that `model_id`.

    A trade that is older than every model stays, unscored.
    """
    history = sorted(
        models, key=lambda model: (model.saved_at_us, model.model_id), reverse=True
    )
    periods = " ".join(
        f"WHEN unix_micros(ts) >= {model.saved_at_us}L THEN {position}"
        for position, model in enumerate(history)
    )
    ids = nested_literal([model.model_id for model in history], "array<bigint>")
    chosen = trades.selectExpr("*", f"CASE {periods} END AS model")
    scored = score_with_selected_model(chosen, history, "model")
    return scored.selectExpr("* EXCEPT (model)", f"{ids}[model] AS model_id")


def with_center(
    scored: DataFrame, models: Sequence[Model], choice: str = "0"
) -> DataFrame:
    """Add `center`, the centre of each row's cluster."""
    centers = nested_literal(
        [model.centers for model in models], "array<array<array<double>>>"
    )
    return scored.selectExpr("*", f"{centers}[{choice}][cluster] AS center")


def flag_anomalies(scored: DataFrame, threshold: float) -> DataFrame:
    """Flag scored trades anew against `threshold`, which is added as a column."""
    return scored.drop("anomaly_prediction").selectExpr(
        "*",
        f"{number(threshold)} AS threshold",
        f"{is_anomaly('anomaly_score', number(threshold))} AS anomaly_prediction",
    )


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """The flagged trades."""
    return scored.filter("anomaly_prediction = 1")
