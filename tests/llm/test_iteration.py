import pytest

from tradewatch.llm.iteration import generations, pinned
from tradewatch.llm.tasks import map_cogroups
from tradewatch.sources.storage import exists


def count_shuffles(df) -> int:
    """Count the shuffles needed to execute `df`, excluding those of its cached inputs."""
    return (
        df._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS")
    )


def test_pinned_table_is_not_reshuffled(spark, spread_out):
    left_df = spark.range(50).selectExpr("id % 7 AS key")
    right_df = spark.range(9).toDF("key")
    assert count_shuffles(left_df.join(right_df, "key")) == 2
    with pinned(left_df, 2, "key") as pinned_df:
        assert count_shuffles(pinned_df.join(right_df, "key")) == 1
        assert (
            count_shuffles(
                map_cogroups(pinned_df, right_df, ["key"], lambda *_: [], "key long")
            )
            == 1
        )
        assert pinned_df.join(right_df, "key").count() == 50
    assert not pinned_df.is_cached


def test_generations_keeps_only_latest_checkpoint(spark):
    with generations(spark) as advance:
        state_df, paths = spark.range(4), []
        for step in range(1, 4):
            state_df, metrics = advance(
                state_df.selectExpr("id + 1 AS id"), least="min(id)"
            )
            paths.append(state_df.inputFiles()[0])
            assert metrics == {"least": step}
            assert [path for path in paths if exists(spark, path)] == paths[-1:]
        assert sorted(row.id for row in state_df.collect()) == [3, 4, 5, 6]
    assert not exists(spark, paths[-1])


def test_generations_deletes_checkpoints_on_failure(spark):
    with pytest.raises(Exception, match="made-up failure"), generations(
        spark
    ) as advance:
        state_df, _ = advance(spark.range(4), rows="count(1)")
        path = state_df.inputFiles()[0]
        advance(
            state_df.filter("raise_error('made-up failure') IS NULL"), rows="count(1)"
        )
    assert not exists(spark, path)
