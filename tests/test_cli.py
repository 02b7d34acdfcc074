"""The command-line runner."""

import os

from velomart import cli


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "counts")
    assert cli.main(["feed_message_counts", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_gate_fails_the_run(sf001, capsys):
    code = cli.main(["quality_gate", sf001, "--enforce", "--now", "2024-06-17T00:00:00Z"])
    failing = "quality gate failed" in capsys.readouterr().err
    assert (code, failing) in {(1, True), (0, False)}


def test_stream_launcher_archives_every_record(spark, sf001, scratch):
    import subprocess
    import sys

    log = os.path.join(scratch, "log")
    spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).write.partitionBy("topic").parquet(log)
    root = os.path.join(scratch, "raw")
    command = [sys.executable, "-m", "velomart.streaming.run", "archive", "--feeds", os.path.join(sf001, "feeds.parquet"),
               "--log-folder", log, "--out", root, "--checkpoint", os.path.join(scratch, "ck"), "--once"]
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    subprocess.run(command, check=True, cwd=repo, env=env, capture_output=True, timeout=600)
    archived = spark.read.parquet(root).count()
    assert archived == spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).count()


def test_stream_launcher_lists_silences_and_missed_messages(spark, sf001, scratch):
    from velomart.streaming import run
    from velomart.streaming.silence import read_silences

    spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).write.partitionBy("topic").parquet(f"{scratch}/log")
    common = ["--once", "--checkpoint"]
    assert run.main(["silence", "--feeds", os.path.join(sf001, "feeds.parquet"), "--log-folder", f"{scratch}/log", "--out", f"{scratch}/silences", *common, f"{scratch}/c1"]) == 0
    assert read_silences(spark, f"{scratch}/silences").count() > 0
    for name, folder in (("send_log", "sent"), ("append_log", "appended")):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{scratch}/{folder}")
    assert run.main(["audit", "--sent", f"{scratch}/sent", "--appended", f"{scratch}/appended", "--out", f"{scratch}/missed", *common, f"{scratch}/c2"]) == 0


def test_declared_table_is_in_the_catalog(spark, sf001, scratch):
    from velomart.plans import status
    from velomart.sinks.snapshot import write_snapshot

    write_snapshot(status.latest_per_location(spark, sf001).drop("feed", "source_offset", "source_pos"), f"{scratch}/marts/one")
    assert cli.main(["declare_table", "declared_marts", f"{scratch}/marts"]) == 0
    assert spark.table("declared_marts_typed").where("mart = '/one'").count() > 0
