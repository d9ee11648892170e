"""Model diagnostics: feature contributions, cluster separation and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradewatch.bounded import fetch
from tradewatch.functions import moments
from tradewatch.functions.clock import utc_date
from tradewatch.functions.literals import nested_literal, number
from tradewatch.model import NUMERIC_FEATURES, Model
from tradewatch.operators import scoring
from tradewatch.operators.columns import aggregate, alias_columns
from tradewatch.operators.features import (
    CATEGORIES,
    MODEL_INPUTS,
    encode,
    with_time_features,
)


def feature_statistics(trades: DataFrame) -> DataFrame:
    """Return the range, mean, population variance and share of total variance per vector slot.

    A single scan computes the numeric feature moments and the label counts. Statistics for the
    one-hot slots are derived from those counts.
    """
    numeric_stats = ", ".join(
        f"struct('{name}' AS feature, double(min({name})) AS min_value,"
        f" double(max({name})) AS max_value, {moments.mean(name)} AS mean_value,"
        f" {moments.variance(name)} AS variance_value)"
        for name in NUMERIC_FEATURES
    )
    group_stats = (
        with_time_features(trades)
        .groupingSets([[], ["side"], ["symbol"]], *CATEGORIES)
        .agg(
            *alias_columns(
                level="grouping_id()",
                size="count(*)",
                numeric=f"array({numeric_stats})",
            )
        )
    )
    label = "coalesce('side=' || side, 'symbol=' || symbol)"
    label_struct = f"struct(level, -size AS rarity, {label} AS feature, size)"
    profile = group_stats.agg(
        *alias_columns(
            total="max(size)",
            numeric="max_by(numeric, level)",
            labels=f"sort_array(collect_list(IF({label} IS NULL, NULL, {label_struct})))",
        )
    )
    slot_stats = profile.selectExpr(
        """concat(numeric, transform(labels, label -> struct(
            label.feature AS feature,
            double(label.size = total) AS min_value,
            1D AS max_value,
            label.size / total AS mean_value,
            label.size / total * ((total - label.size) / total) AS variance_value
        ))) AS slots"""
    )
    return slot_stats.selectExpr(
        "aggregate(slots, 0D, (sum, slot) -> sum + slot.variance_value) AS all_variance",
        "posexplode(slots) AS (slot, figures)",
    ).selectExpr(
        "slot",
        "figures.*",
        "try_divide(figures.variance_value, all_variance) AS variance_share",
    )


def explain(scored: DataFrame, model: Model) -> DataFrame:
    """Add each input's share of the squared score (`shares`) and the top input (`main_feature`)."""
    space = model.space
    slot_groups = [[slot] for slot in range(len(NUMERIC_FEATURES))]
    slot_groups += [
        range(space.width)[space.slots(category)] for category in CATEGORIES
    ]
    contributions = ", ".join(
        " + ".join(f"pow(features_array[{slot}] - center[{slot}], 2)" for slot in slots)
        or "0D"
        for slots in slot_groups
    )
    total = " + ".join(f"_amounts[{group}]" for group in range(len(slot_groups)))
    feature_names = nested_literal(MODEL_INPUTS, "array<string>")
    top_feature = f"element_at({feature_names}, int(array_position(_amounts, array_max(_amounts))))"
    return (
        scoring.with_center(encode(scored, space), [model])
        .selectExpr("*", f"array({contributions}) AS _amounts")
        .selectExpr("*", f"{total} AS _total")
        .selectExpr(
            "* EXCEPT (_amounts, _total)",
            "transform(_amounts, amount -> IF(_total > 0, amount / _total, 0D)) AS shares",
            f"IF(_total > 0, {top_feature}, NULL) AS main_feature",
        )
    )


def aggregate_by_cluster(
    scored: DataFrame, model: Model, /, **measures: str
) -> DataFrame:
    """Return every `cluster` of `model` with its `center` and `measures` (0 for empty clusters)."""
    totals = aggregate(scored, ["cluster"], **measures)
    clusters = scored.sparkSession.range(len(model.centers), numPartitions=1)
    padded = totals.unionByName(
        clusters.selectExpr("int(id) AS cluster"), allowMissingColumns=True
    )
    filled = aggregate(
        padded, ["cluster"], **{m: f"coalesce(max({m}), 0)" for m in measures}
    )
    return scoring.with_center(filled, [model]).selectExpr(
        "cluster", "center", *measures
    )


def cluster_sizes(trades: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's center, trade count and sum of squared distances."""
    assigned = scoring.with_nearest(trades, [model])
    return aggregate_by_cluster(
        assigned, model, trades="count(*)", squared_distance="sum(squared_distance)"
    )


def compare_cluster_counts(trades: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each model's cost and separation, marking the best-separated model as `chosen`.

    `separation` is the simplified silhouette: the mean of (b - a) / b, where a and b are the
    distances to the nearest and second-nearest centers.
    """
    assigned = scoring.with_nearest(
        scoring.explode_by_model(trades, models), models, "model", runner_up=True
    )
    metrics = aggregate(
        assigned,
        ["model"],
        squared_distance="sum(squared_distance)",
        separation="avg(coalesce(1 - sqrt(try_divide(squared_distance, second_distance)), 0))",
    )
    centers = nested_literal(
        [model.centers for model in models], "array<array<array<double>>>"
    )
    candidates = metrics.selectExpr(
        f"{centers}[model] AS centers", "squared_distance", "separation"
    )
    summary = candidates.agg(
        *alias_columns(
            fits="collect_list(struct(size(centers) AS k, centers, squared_distance, separation))",
            best="min_by(size(centers), struct(-separation, size(centers)))",
        )
    )
    return summary.selectExpr("best", "inline(fits)").selectExpr(
        "* EXCEPT (best)", "k = best AS chosen"
    )


def silhouette(trades: DataFrame, model: Model) -> DataFrame:
    """Return the exact mean silhouette of each cluster, using squared Euclidean distance.

    Pairwise distances are not needed: the mean squared distance from a point to a cluster is its
    squared distance to the cluster's mean plus the cluster's variance. Scans `trades` twice.
    """
    slots = [f"features_array[{slot}]" for slot in range(model.space.width)]
    assigned = scoring.with_nearest(trades, [model]).selectExpr(
        *MODEL_INPUTS, "cluster AS own"
    )
    cluster_stats = aggregate(
        encode(assigned, model.space),
        ["own"],
        size="count(*)",
        mean=f"array({', '.join(f'avg({slot})' for slot in slots)})",
        variance=" + ".join(f"var_pop({slot})" for slot in slots),
    )
    means = list(model.centers)
    intra_dists = ["double(NULL)"]
    inter_dists = ["double(NULL)"]
    for cluster, size, mean, variance in fetch(cluster_stats, "clusters"):
        means[cluster] = mean
        distance = f"(_d{cluster} + {number(variance)})"
        inter_dists.append(f"IF(own = {cluster}, NULL, {distance})")
        if size > 1:
            intra_dists.append(
                f"IF(own = {cluster}, {distance} * {number(size / (size - 1))}, NULL)"
            )
    distances = scoring.with_distance_metrics(
        assigned,
        [model.moved_to(means)],
        "0",
        a=f"coalesce({', '.join(intra_dists)})",
        b=f"least({', '.join(inter_dists)}, NULL)",
    )
    return aggregate(
        distances.drop("cluster"),
        ["own AS cluster"],
        trades="count(*)",
        mean_silhouette="avg(coalesce(try_divide(b - a, greatest(a, b)), 0))",
    )


def compare_models(trades: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compare each saved model's predictions with the latest model's, per symbol, in one scan."""
    latest_model = max(models, key=lambda model: model.model_id)
    scored = scoring.score(trades, latest_model).selectExpr(
        *MODEL_INPUTS, "anomaly_prediction AS newest_prediction"
    )
    totals = aggregate(
        scoring.score_with_all_models(scored, models),
        ["model", "symbol"],
        trades="count(*)",
        mean_score="avg(anomaly_score)",
        anomalies="sum(anomaly_prediction)",
        flagged_by_both="sum(anomaly_prediction * newest_prediction)",
        only_this="count_if(anomaly_prediction > newest_prediction)",
        only_newest="count_if(anomaly_prediction < newest_prediction)",
    )
    model_ids = nested_literal([model.model_id for model in models], "array<bigint>")
    return totals.selectExpr(f"{model_ids}[model] AS model_id", "* EXCEPT (model)")


def daily_drift(scored: DataFrame, model: Model) -> DataFrame:
    """Return the daily mean score, anomaly rate, cluster distribution and distribution drift.

    `share_shift` is the total variation distance from the cluster distribution of all earlier
    dates: 0 for identical distributions, 1 for disjoint ones.
    """
    sizes = ", ".join(
        f"count_if(cluster = {cluster})" for cluster in range(len(model.centers))
    )
    daily = aggregate(
        scored,
        [f"{utc_date('ts')} AS trade_date"],
        trades="count(*)",
        mean_score="avg(anomaly_score)",
        anomaly_rate="avg(anomaly_prediction)",
        sizes=f"array({sizes})",
    )
    baseline_window = (
        "OVER (PARTITION BY cluster ORDER BY trade_date"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    shares = daily.selectExpr(
        "* EXCEPT (sizes)", "posexplode(sizes) AS (cluster, size)"
    ).selectExpr(
        "*",
        "size / trades AS share",
        f"sum(size) {baseline_window} / sum(trades) {baseline_window} AS usual_share",
    )
    return aggregate(
        shares,
        ["trade_date", "trades", "mean_score", "anomaly_rate"],
        cluster_shares="sort_array(collect_list(struct(cluster, share))).share",
        share_shift="sum(abs(share - usual_share)) / 2",
    )
