"""The command-line entry."""

from __future__ import annotations

from hearth.__main__ import jobs, main


def test_lists_and_runs_a_job(spark, data_dir, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "group_quartiles" in listed and "prepare_listings" not in listed
    assert set(listed) == set(jobs())
    assert main(["run", "group_quartiles", f"{data_dir}/sf0.001", f"{scratch}/gq"]) == 0
    assert spark.read.parquet(f"{scratch}/gq").count() > 0
    assert main(["run", "no_such_job", f"{data_dir}/sf0.001", f"{scratch}/x"]) == 2
