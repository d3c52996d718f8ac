"""Results are unchanged when shuffle files are lost, as happens on executor failure."""

import pytest

from doorplate.llm import queries
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.stored_tokens])
def test_stage_recomputation_is_deterministic(spark, sample_dir, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, sample_dir))
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def simulate_shuffle_loss(df):
        df.collect()
        tracker.removeOutputsOnHost(
            spark._jsc.sc().env().blockManager().blockManagerId().host()
        )
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(simulate_shuffle_loss(df))
    )
    assert (
        collect_sorted_rows(simulate_shuffle_loss(query(spark, sample_dir))) == expected
    )
