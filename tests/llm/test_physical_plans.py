"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tradewatch.llm import queries


@pytest.fixture
def plans_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query and its intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def capture_plans(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.document_segmentations,
        queries.document_languages,
    ],
)
def test_text_queries_use_one_python_operator_and_no_shuffle(plans_of, query):
    plan = plans_of(query)
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
        and "Exchange" not in plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_url_filter_runs_in_jvm_and_prunes_html_column(plans_of):
    plans = plans_of(queries.url_verdicts)
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|html", plans)
