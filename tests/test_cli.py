from plie.__main__ import _jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(_jobs()) and "instructor_stats" in names and "request_log_apply" in names


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    main(["table_counts", sf001, "--out", out])
    row = spark.read.parquet(out).collect()[0]
    assert row.users > 0 and row.classes > 0
