"""The command line runs a named job and prints its result."""

from __future__ import annotations

from carelake.__main__ import main
from carelake.session import scale_settings


def test_cli_runs_a_job(spark, data_dir, capsys, tmp_path):
    main(["mortality_by_cohort", f"{data_dir}/sf0.001", "--show", "3", "--save", str(tmp_path / "out"),
          "--input-bytes", str(10 * 1024**3)])
    assert "mortality_rate" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_scale_settings_size_partitions_to_the_input():
    assert scale_settings(100 * 1024**4)["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "8"
