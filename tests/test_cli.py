"""Tests for the command-line interface."""

import pytest

from plumbline.catalog import discover_jobs
from plumbline.cli import main
from plumbline.sources.store import Store


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(spark, awkward, tmp_path, capsys):
    main(
        [
            "preview_rows",
            "--data",
            awkward.folder,
            "--output",
            str(tmp_path),
            "--n",
            "2",
        ]
    )

    assert "row_no" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("preview_rows").count() == 2


@pytest.mark.parametrize(
    ("options", "stored"),
    [([], {"load_cache_files", "quarantine"}), (["--skip-result"], {"quarantine"})],
)
def test_side_outputs_are_written_to_output_folder(
    spark, awkward, tmp_path, options, stored
):
    main(
        [
            "load_cache_files",
            "--data",
            awkward.folder,
            "--output",
            str(tmp_path),
            *options,
        ]
    )

    assert {path.name for path in tmp_path.iterdir()} == stored


def test_conf_option_sets_spark_conf(spark, awkward, capsys):
    args = ["preview_rows", "--data", awkward.folder, "--conf"]

    main([*args, "spark.plumbline.note=a=b"])
    with pytest.raises(SystemExit):
        main([*args, "no-value"])

    assert spark.conf.get("spark.plumbline.note") == "a=b"
    assert "expected NAME=VALUE" in capsys.readouterr().err
