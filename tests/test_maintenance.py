"""What the writing jobs leave behind, and what happens when they are repeated or interrupted.

The malformed dump files here are made up for the tests.
"""

import csv
import io
import json
import random
from datetime import date, datetime
from itertools import count, product
from pathlib import Path

import pytest

from askmill import Forum, Source
from askmill.jobs import loading, upkeep, users
from askmill.maintenance.imports import read_stored_posts
from askmill.sources import chunks, delimited, files
from askmill.sources.schemas import SCHEMAS
from askmill.sources.store import Store
from tests.crashes import crashing_after_writes, restart_until_done
from tests.support import (
    make_answer,
    assert_matches_definition,
    assert_rows,
    append_raw_rows,
    get_physical_plan,
    make_question,
    collect_rows,
    session_settings,
    write_forum,
)

NOW = datetime(2011, 1, 1)


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_rejected_records_are_kept_with_their_file_and_problem(spark, tmp_path):
    folder = write_forum(
        tmp_path,
        dump_files=[(1, "a.csv", "answers", "csv", "Score,Id\n1,2\nNA,3\n4\n")],
    )
    assert_rows(
        loading.import_dump_files(spark, folder, output=f"{folder}/store").select(
            "id", "score"
        ),
        [(2, 1)],
    )
    expected = [
        ("answers", 1, "a.csv", 2, "score is no int", "NA,3"),
        ("answers", 1, "a.csv", 3, "wrong number of fields", "4"),
    ]
    assert_rows(Store(spark, f"{folder}/store").rejected.read(), expected)


def test_files_on_disk_may_differ_in_header_and_line_ends(spark, tmp_path):
    for name, text in {
        "a": b'Id,Body\r\n1,"x\r\ny"\r\n',
        "b": b"Body,Id\nz,2",
        "empty": b"",
    }.items():
        (tmp_path / name).write_bytes(text)
    imported = loading.import_dump_files(spark, Source(), files=str(tmp_path))
    assert_rows(imported.select("id", "body"), [(1, "x\r\ny"), (2, "z")])


def test_files_shared_by_many_tasks_parse_like_whole_ones(spark, tmp_path, monkeypatch):
    draw, texts = random.Random(0), {}
    for name, header, line_end in (
        ("a", ["Id", "Body"], "\r\n"),
        ("b", ["Body", "Id"], "\n"),
    ):
        lines = ["\N{BYTE ORDER MARK}" + ",".join(header)]
        for number in range(400):
            body = "".join(
                draw.choices(
                    ["é", ",", '"', "\n", "\r\n", "\n1,x\n"],
                    k=draw.choice([0, 1, 3, 20]),
                )
            )
            record = {"Id": draw.choice([number, number, "NA"]), "Body": body}
            csv.DictWriter(line := io.StringIO(), header).writerow(record)
            lines += [
                line.getvalue().removesuffix("\r\n"),
                *draw.choice([[], [], [""], ['5" disk'], ['7,7"']]),
            ]
        texts[name] = line_end.join(lines)
        (tmp_path / name).write_bytes(texts[name].encode())
    delivered = [
        (number, name, "questions", "csv", text)
        for number, (name, text) in enumerate(texts.items())
    ]
    whole = delimited.parse_dump_files(
        spark.createDataFrame(delivered, SCHEMAS["dump_files"])
    )

    monkeypatch.setattr(chunks, "LINES_PER_CHUNK", 3)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        shared = delimited.read_file_records(spark, str(tmp_path), "csv", "questions")
    assert_rows(shared.drop("file_id"), collect_rows(whole.drop("file_id")))


def test_importing_the_same_files_again_doubles_nothing(spark, tmp_path):
    for name, expected in (("1", [(1,)]), ("1", [(1,)]), ("2", [(1,), (2,)])):
        if not (tmp_path / name).exists():
            (tmp_path / name).write_text(f"Id\n{name}")
        imported = loading.import_dump_files(
            spark, Source(), output=f"{tmp_path}/store", files=f"{tmp_path}/{name}"
        )
        assert_rows(imported.select("id"), expected)


@pytest.mark.parametrize(
    "job",
    [
        upkeep.validate_answers,
        upkeep.collapse_repeated_answers,
        upkeep.export_question_threads,
        users.user_profiles,
        loading.delimited_round_trip,
    ],
)
def test_one_shot_writers_finish_after_a_crash_in_each_write(
    spark, tmp_path, monkeypatch, job
):
    folder = write_forum(
        tmp_path,
        questions=[make_question(1, title="T", body="B")],
        answers=[make_answer(1, 1), make_answer(2, 9)],
    )
    touch, calls = files.touch, count()

    def crash_every_other_time(*arguments):
        if next(calls) % 2 == 0:
            raise RuntimeError("made-up crash")
        touch(*arguments)

    monkeypatch.setattr(files, "touch", crash_every_other_time)
    _, crashes = restart_until_done(
        lambda: job(spark, folder, output=f"{folder}/output")
    )
    assert crashes > 0
    assert (
        assert_matches_definition(
            job(spark, folder, output=f"{folder}/output"), job.__name__, folder
        )
        > 0
    )


def test_imported_files_can_be_analysed(spark, tmp_path):
    lines = [
        "Body\tExtra\tId\tTitle",
        '"Go\n\t""on"" \\"\tx\t1\t NA ',
        "text\tx\t#REF\t",
        "short\t2",
        "a\tb\t3\tc\td",
    ]
    (tmp_path / "dump.tsv").write_text("\n".join(lines))
    store = str(tmp_path / "store")
    loading.import_dump_files(
        spark, Source(), output=store, files=str(tmp_path / "dump.tsv"), file_type="tsv"
    )
    stored = Forum(spark, Source(store, format="store")).raw("questions")
    assert_rows(stored, [(1, None, None, None, None, " NA ", 'Go\n\t"on" \\')])
    problems = ["id is no bigint", "wrong number of fields", "wrong number of fields"]
    assert_rows(
        Store(spark, store).rejected.read().select("file_name", "problem"),
        [("dump.tsv", p) for p in problems],
    )


def test_an_import_survives_a_crash_after_each_write(spark, awkward, tmp_path):
    def run():
        return loading.resume_dump_import(
            spark, awkward, output=str(tmp_path), trial_files=7
        )

    with crashing_after_writes("import-2"):
        ledger, crashes = restart_until_done(run)
    assert crashes == 5
    assert_matches_definition(ledger, "resume_dump_import", awkward)
    assert read_stored_posts(Store(spark, str(tmp_path))).count() == sum(
        row.accepted for row in ledger.collect()
    )
    finished = list_files(tmp_path)
    run()
    assert list_files(tmp_path) == finished


def test_merging_a_dump_again_changes_no_post(spark, tmp_path):
    dump = (1, "q.csv", "questions", "csv", "Id,Score\n1,7\n3,8\n3,9\n")
    folder = write_forum(
        tmp_path,
        questions=[make_question(1), make_question(1), make_question(2)],
        dump_files=[dump],
    )
    for origin_of_new in ("inserted", "updated"):
        merged = upkeep.merge_question_dump(spark, folder, output=f"{folder}/store")
        assert_rows(
            merged.select("id", "score", "origin"),
            [(1, 7, "updated"), (2, 0, "kept"), (3, 9, origin_of_new)],
        )


def test_a_later_merge_ignores_older_changes(spark, tmp_path):
    store = str(tmp_path / "store")
    for name, change_id, score in (("first", 5, 50), ("late", 4, 40)):
        change = (change_id, NOW, NOW, "update", *make_answer(1, 1, score=score))
        folder = write_forum(
            tmp_path / name, answers=[make_answer(1, 1)], answer_changes=[change]
        )
        assert_rows(
            upkeep.merge_answer_changes(spark, folder, output=store),
            [make_answer(1, 1, score=50)],
        )


def test_a_refresh_writes_only_touched_totals_and_follows_a_growing_feed(
    spark, tmp_path
):
    def moved_to(change_id, day):
        return (
            change_id,
            NOW,
            NOW,
            "update",
            *make_answer(1, 1, created=f"2008-06-0{day}T00:00:00Z", score=day),
        )

    posts = {
        "questions": [make_question(1, created="2007-01-01T00:00:00Z")],
        "answers": [make_answer(1, 1)],
    }
    folder = write_forum(tmp_path, **posts, answer_changes=[moved_to(1, 2)])
    upkeep.refresh_daily_user_score(spark, folder, output=f"{folder}/totals")
    append_raw_rows(folder, "answer_changes", [moved_to(2, 3)])
    refreshed = upkeep.refresh_daily_user_score(
        spark, folder, output=f"{folder}/totals"
    )
    assert_rows(refreshed, [(1, date(2007, 1, 1), 0), (2, date(2008, 6, 3), 3)])
    rewritten = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{folder}/totals/volume=*/*upsert*"
    )
    assert_rows(
        rewritten.select("user_id", "day").distinct(),
        [(2, date(2008, 6, day)) for day in (1, 2, 3)],
    )


def test_separate_batches_add_up_without_the_posts_and_survive_crashes(spark, tmp_path):
    def refresh(name, change, **posts):
        folder = str(tmp_path / name)
        for table, rows in {**posts, "answer_changes": [change]}.items():
            append_raw_rows(folder, table, rows)
        return upkeep.refresh_daily_user_score(
            spark, folder, output=str(tmp_path / "totals")
        )

    first, second = (
        (n, NOW, NOW, "insert", *make_answer(n, 1, score=n)) for n in (5, 7)
    )
    with crashing_after_writes("refresh-1"), pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        refresh("first", first, questions=[], answers=[make_answer(1, 1, score=1)])
    for name, change in (("second", second), ("repeat", first)):
        assert_rows(refresh(name, change), [(2, date(2008, 6, 1), 13)])


def test_replacing_a_year_leaves_the_others_and_never_just_empties_a_folder(
    spark, tmp_path
):
    def publish(name, questions):
        folder = write_forum(tmp_path / name, questions=questions)
        return upkeep.publish_posts_by_year(
            spark, folder, output=str(tmp_path / "posts")
        ).select("year", "posts")

    in_2009 = make_question(2, created="2009-05-05T00:00:00Z")
    publish("first", [make_question(1), in_2009])
    untouched = list_files(tmp_path / "posts/post_type=question/year=2008")
    assert_rows(publish("second", [in_2009] * 3), [(2008, 1), (2009, 3)])
    assert list_files(tmp_path / "posts/post_type=question/year=2008") == untouched

    published = list_files(tmp_path / "posts")
    with pytest.raises(ValueError, match="no question from 2009"):
        publish("wrong", [make_question(1)])
    assert list_files(tmp_path / "posts") == published


def test_quarantined_answers_keep_their_raw_values(spark, tmp_path):
    sound = make_answer(1, 1)
    undated = make_answer(2, 1, " 7 ", "yesterday")
    folder = write_forum(
        tmp_path, questions=[make_question(1)], answers=[sound, undated]
    )
    upkeep.validate_answers(spark, folder, output=f"{folder}/checked")
    assert_rows(Forum(spark, f"{folder}/checked").raw("answers"), [sound])
    assert_rows(
        spark.read.parquet(f"{folder}/checked/quarantine.parquet"),
        [(*undated, "bad_date")],
    )


def test_exported_pages_nest_their_answers_in_order(spark, tmp_path):
    folder = write_forum(
        tmp_path,
        questions=[make_question(1, title="T")],
        answers=[make_answer(n, 1) for n in (3, 1, 2)],
    )
    upkeep.export_question_threads(
        spark, folder, output=f"{folder}/threads", page_size=2
    )
    lines = [
        line
        for file in tmp_path.glob("threads/*.json")
        for line in file.read_text().splitlines()
    ]
    nested = [
        {"answer_id": n, "user_id": 2, "created_on": "2008-06-01", "score": 0}
        for n in (1, 2, 3)
    ]
    assert sorted(map(json.loads, lines), key=lambda page: page["page"]) == [
        {"question_id": 1, "page": 1, "title": "T", "answers": nested[:2]},
        {"question_id": 1, "page": 2, "title": "T", "answers": nested[2:]},
    ]


def test_bucketed_tables_join_without_a_shuffle(spark, sample, tmp_path):
    def run(buckets):
        return upkeep.bucketed_question_answer_join(
            spark, sample, output=str(tmp_path), database="qa", buckets=buckets
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(run(2))
        replaced = run(3)
        assert "Exchange" not in get_physical_plan(replaced)
    assert_matches_definition(replaced, "bucketed_question_answer_join", sample)


def test_a_resumed_run_of_reports_does_only_what_is_left(spark, awkward, tmp_path):
    output = str(tmp_path / "reports")
    chosen = ["top_domains", "active_users"]
    started = upkeep.run_all_reports(
        spark, awkward, output=output, reports=chosen, stop_after=1
    )
    assert_rows(started.select("report"), [("top_domains",)])
    saved = list_files(f"{output}/top_domains") | list_files(f"{output}/cleaned")
    resumed = upkeep.run_all_reports(
        spark, str(tmp_path / "source-is-gone"), output=output
    )
    assert_matches_definition(resumed, "run_all_reports", awkward)
    assert (
        list_files(f"{output}/top_domains") | list_files(f"{output}/cleaned") == saved
    )


def test_an_unknown_report_is_refused(spark, awkward):
    with pytest.raises(ValueError, match="unknown reports"):
        upkeep.run_all_reports(spark, awkward, reports=["gossip"])


@pytest.mark.parametrize("file_type", ["csv", "tsv"])
def test_every_short_string_of_special_characters_survives_a_dump(
    spark, tmp_path, file_type
):
    characters = 'a ,\t"\\\r\n#\0\N{BYTE ORDER MARK}😀'
    texts = [
        "".join(chosen)
        for length in (1, 2, 3)
        for chosen in product(characters, repeat=length)
    ]
    questions = [(None, text, "NA", None, None, text, text) for text in texts] + [
        (None,) * 7
    ]
    folder = write_forum(tmp_path, questions=questions)
    assert_rows(
        loading.delimited_round_trip(spark, folder, file_type=file_type), questions
    )
