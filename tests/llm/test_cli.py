"""Tests for running individual operators as CLI jobs. The secret and email address are synthetic."""

from pathlib import Path

import pytest

from lakewright.llm import cli, queries
from lakewright.llm.pseudonyms import pseudonymise
from lakewright.session import get_shared_folder
from tests.llm.corpus import documents
from tests.support.frames import to_sorted_tuples, values

TEXT = "write to ann@mail.example today"
SECRET = "made up for this test"


@pytest.fixture
def run(spark, tmp_path):
    documents(spark, [TEXT, TEXT.upper()]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_job(name):
        cli.main([name, "--data", str(tmp_path), "--output", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name))

    return run_job


def test_job_writes_output_and_cleans_up_staging_files(spark, run):
    files_before = set(Path(get_shared_folder(spark)).rglob("*.parquet"))
    assert to_sorted_tuples(
        run("near_duplicate_components"), "doc_id", "component_id"
    ) == [(0, 0), (1, 0)]
    assert set(Path(get_shared_folder(spark)).rglob("*.parquet")) == files_before


def test_pseudonymisation_job_requires_configured_secret(spark, run):
    with pytest.raises(SystemExit):
        run("pseudonymised_documents")
    spark.conf.set(queries.PSEUDONYM_SECRET_SETTING, SECRET)
    try:
        output_df = run("pseudonymised_documents")
    finally:
        spark.conf.unset(queries.PSEUDONYM_SECRET_SETTING)
    assert TEXT not in values(output_df, "text")
    assert TEXT in values(
        pseudonymise(output_df, SECRET.encode(), restore=True), "text"
    )
