"""The command line lists jobs and runs one into a Parquet folder."""

from hirescope.__main__ import jobs, main


def test_run_writes_output(spark, sf0001, tmp_path):
    out = tmp_path / "health"
    assert main(["run", "dataset_health", sf0001, "--output", str(out)]) == 0
    row = spark.read.parquet(str(out)).first()
    assert row.status == "ok" and row.rows > 0


def test_unknown_job(spark, sf0001):
    assert main(["run", "no_such_job", sf0001]) == 2
