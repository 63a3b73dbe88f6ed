"""The application stream reads a table stored as one file or as many."""

import pytest

from medmatch.plans import jobs
from medmatch.session import scratch_path
from medmatch.streaming.ingest import edge_table

from .conftest import rows_of_spark, scale_dir


def test_one_file_and_many_give_the_same_edges(spark):
    folder = scale_dir("sf0.001")
    copy = scratch_path(spark, "many-files")
    spark.read.parquet(f"{folder}/applications.parquet").repartition(5).write.parquet(f"{copy}/applications.parquet")
    one = rows_of_spark(jobs.application_ingest(spark, folder))
    assert one and one == rows_of_spark(jobs.application_ingest(spark, copy))


def test_missing_partials_are_an_empty_table_but_broken_ones_an_error(spark, tmp_path):
    assert edge_table(spark, str(tmp_path / "new")).count() == 0
    (tmp_path / "partials").mkdir()
    (tmp_path / "partials" / "part-0.parquet").write_bytes(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        edge_table(spark, str(tmp_path)).count()
