"""Physical plan tests: which operators shuffle document text and which may use Python workers."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.llm import queries
from skyledger.llm.corpus import read_corpus
from skyledger.llm.simhash import drop_near_duplicates


@pytest.fixture
def plans(capsys, monkeypatch):
    """Return a function that gets the physical plans of all intermediate writes and the result."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        write_parquet(writer, *args)

    def get_plans(df):
        df.explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plans


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.secret_findings])
def test_operator_runs_entirely_in_jvm(spark, empty_corpus, plans, query):
    physical_plans = plans(query(spark, empty_corpus))
    assert len(physical_plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(physical_plans)
    )


@pytest.mark.parametrize("query", [queries.token_counts, queries.benchmark_leaks])
def test_operator_uses_single_scan_with_column_pruning(spark, corpus, plans, query):
    (plan,) = plans(query(spark, corpus))
    assert (
        "Exchange" not in plan
        and len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_drop_near_duplicates_shuffles_text_once(spark, empty_corpus, plans, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    *_, plan = plans(
        drop_near_duplicates(read_corpus(spark, empty_corpus, "documents"))
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
