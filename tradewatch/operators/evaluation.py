"""Evaluation of anomaly scores and predictions, using external prices to label mispriced trades."""

from pyspark.sql import DataFrame

from tradewatch.functions.literals import number
from tradewatch.operators.columns import aggregate
from tradewatch.operators.numbering import with_global_row_number
from tradewatch.workspace import materialize

FAIR_PRICE_RATIO_BOUNDS = (0.9, 1.1)


def evaluate(
    scored: DataFrame, ratio_bounds: tuple[float, float] = FAIR_PRICE_RATIO_BOUNDS
) -> DataFrame:
    """Compute precision, recall and ROC AUC per symbol and overall (as symbol `ALL`).

    Only trades with a non-null `price_ratio` are evaluated, and those outside `ratio_bounds` are
    labeled mispriced. The AUC is the fraction of (mispriced, fairly priced) pairs in which the
    mispriced trade scores higher, with ties counting half. It is derived from rank sums
    (Mann-Whitney U), which avoids pairwise comparisons. Metrics with a zero denominator are null.
    """
    lower_bound, upper_bound = map(number, ratio_bounds)
    labeled = scored.selectExpr(
        "explode(array(symbol, 'ALL')) AS symbol",
        "line_id",
        "IF(price_ratio IS NULL, NULL, anomaly_score) AS score",
        f"price_ratio < {lower_bound} OR price_ratio > {upper_bound} AS is_mispriced",
        "price_ratio IS NOT NULL AND anomaly_prediction = 1 AS is_flagged",
    )
    counts_by_score = aggregate(
        with_global_row_number(
            materialize(labeled), "place", "symbol", "score", "line_id"
        ),
        ["symbol", "score"],
        trades="count(*)",
        judged_trades="count(score)",
        mispriced="count_if(is_mispriced)",
        flagged="count_if(is_flagged)",
        caught="count_if(is_mispriced AND is_flagged)",
        first_place="CAST(min(IF(score IS NULL, NULL, place)) AS DECIMAL(18))",
    )
    count_columns = ("trades", "judged_trades", "mispriced", "flagged", "caught")
    totals = aggregate(
        counts_by_score,
        ["symbol"],
        **{name: f"sum({name})" for name in count_columns},
        # Twice the Mann-Whitney U statistic. Tied scores get their average rank.
        doubled_wins="sum(mispriced * (2 * first_place + judged_trades))"
        " - sum(mispriced) * (2 * min(first_place) + sum(mispriced))",
    )
    auc_denominator = "2D * mispriced * (judged_trades - mispriced)"
    return totals.selectExpr(
        "* EXCEPT (doubled_wins)",
        "try_divide(caught, flagged) AS flag_precision",
        "try_divide(caught, mispriced) AS flag_recall",
        f"try_divide(double(doubled_wins), {auc_denominator}) AS score_auc",
    )
