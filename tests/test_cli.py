"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from leadline.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "lead_time_paths" in capsys.readouterr().out


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "paths")
    assert main(["lead_time_paths", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["lead_time_paths"](spark, sf0001).count()


def test_runs_the_live_job_once(spark, sf0001, tmp_path):
    from leadline.sources.tables import read_table
    from leadline.streaming.sinks import latest_rows, read_changelog
    read_table(spark, sf0001, "feed_messages").write.parquet(str(tmp_path / "topic"))
    assert main(["stream_lead_time", "--segments", str(tmp_path / "topic"), "--changelog", str(tmp_path / "log"),
                 "--checkpoint", str(tmp_path / "ck"), "--once"]) == 0
    assert latest_rows(read_changelog(spark, str(tmp_path / "log")), ["issue_id"]).count() > 0
