"""Tests for checkpointing and resuming a multi-stage pipeline."""

import pytest
from pyspark.sql.functions import concat, lit

from flyleaf.jobs import stages
from flyleaf.sources.versions import VersionedStore
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at


@pytest.fixture
def chain(spark, tmp_path):
    """Return a pipeline runner and the list of started stages. Each stage appends its name to the text column."""
    spark.range(3).withColumn("text", lit("")).write.parquet(str(tmp_path / "input"))
    started_stages = []

    def make_stage(name):
        def append_name(df):
            started_stages.append(name)
            return df.withColumn("text", concat("text", lit(name)))

        return name, append_name

    def run_pipeline(stage_names):
        source_df = spark.read.parquet(str(tmp_path / "input"))
        return stages.run_stages(
            source_df, list(map(make_stage, stage_names)), str(tmp_path / "work")
        )

    return run_pipeline, started_stages


@pytest.mark.parametrize(
    ("owner", "step"), [(stages, "write_texts"), (VersionedStore, "commit")]
)
def test_interrupted_run_resumes_after_last_committed_stage(chain, owner, step):
    run_pipeline, started_stages = chain
    with stopped_at(owner, step, call=4):
        run_pipeline("abcde")
    for _ in range(2):
        assert_rows_equal(
            run_pipeline("abcde"), [(row_id, "abcde") for row_id in range(3)]
        )
    assert "".join(started_stages) == "abcd" + "de"


def test_intermediate_outputs_are_deleted(chain, tmp_path):
    run_pipeline, _ = chain
    run_pipeline("abcde")
    assert (
        len(list((tmp_path / "work/data").iterdir())) == 1
        and (tmp_path / "input").exists()
    )


def test_resume_rejects_changed_stages_or_input(spark, chain, tmp_path):
    run_pipeline, _ = chain
    run_pipeline("ab")
    with pytest.raises(ValueError, match="other stages"):
        run_pipeline("ac")
    spark.range(1).withColumn("text", lit("")).write.mode("append").parquet(
        str(tmp_path / "input")
    )
    with pytest.raises(ValueError, match="other input"):
        run_pipeline("ab")
