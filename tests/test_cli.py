"""Tests for the command-line interface."""

import pytest

from askmill.cli import build_parser, main
from askmill.jobs import all_jobs
from tests.support import make_answer, assert_rows, make_question, write_forum

QUESTION = make_question(1, title="T", body='Rust, "Go"\r\nand Go')


@pytest.fixture
def folder(tmp_path):
    return write_forum(
        tmp_path,
        questions=[QUESTION],
        answers=[make_answer(5, 1, score=3), make_answer(6, 1, score=4)],
    )


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name.replace("_", "-"), "--help"])
        assert "--source" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
class TestCommands:
    def test_accepts_list_arguments_and_per_table_paths(self, folder, capsys):
        main(
            [
                "language-mentions",
                "--table",
                f"questions={folder}/questions.parquet",
                "--terms",
                "Rust",
                "Go",
            ]
        )
        assert "|Go|2|" in capsys.readouterr().out.replace(" ", "")

    def test_daily_user_score_prints_combined_posts_first(self, folder, capsys):
        main(["daily-user-score", "--source", folder])
        output = capsys.readouterr().out.replace(" ", "")
        assert output.index("|3|2008-06-01|2|") < output.index("|2|2008-06-01|7|")

    def test_applies_threshold_and_saves_output(self, spark, folder):
        main(
            [
                "active-users",
                "--source",
                folder,
                "--burst-over",
                "1",
                "--save",
                f"{folder}/saved",
            ]
        )
        assert_rows(spark.read.parquet(f"{folder}/saved"), [(2,)])

    def test_loads_extractor_from_import_path(self, folder, capsys):
        main(
            [
                "custom-extractor-counts",
                "--source",
                folder,
                "--extractor",
                "shlex:split",
            ]
        )
        assert "|Go|2|" in capsys.readouterr().out.replace(" ", "")

    def test_drop_anonymous_excludes_anonymous_posts(self, spark, tmp_path):
        folder = write_forum(
            tmp_path,
            questions=[make_question(1, "NA", score=1), make_question(2, "7", score=2)],
        )
        main(
            [
                "user-score-in-range",
                "--source",
                folder,
                "--drop-anonymous",
                "--save",
                f"{folder}/saved",
            ]
        )
        assert_rows(spark.read.parquet(f"{folder}/saved"), [(7, 2)])

    def test_exits_on_invalid_date_bound(self, folder):
        with pytest.raises(SystemExit, match="day-month-year"):
            main(["user-score-lookup", "--source", folder, "--start", "2008-01-01"])

    def test_exits_when_source_is_not_a_store(self, folder):
        with pytest.raises(SystemExit, match="no stored questions"):
            main(["top-domains", "--source", folder, "--format", "store"])

    def test_exits_on_missing_table_location(self):
        with pytest.raises(
            SystemExit, match="no location is given for the table questions"
        ):
            main(["top-domains"])
