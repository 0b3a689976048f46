"""Tests for the training data CLI."""

import pytest

from askmill.llm.cli import JOBS, main
from tests.llm.corpus import table
from tests.support import assert_rows


def test_every_job_has_subcommand_with_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
        assert "--source" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    table(spark, [(1, "Menu\none", "a"), (2, "Menu\ntwo", "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "texts-without-boilerplate",
            "--source",
            str(tmp_path),
            "--min-sites",
            "2",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/saved"), [(1, "one", 2, 1), (2, "two", 2, 1)]
    )
