"""Tests for reading posts from the supported source formats."""

from pyspark.sql.datasource import DataSource, DataSourceReader

from askmill import Forum, Source
from askmill.jobs import loading, streams
from askmill.sources.delimited import write_dump
from tests.support import make_answer, assert_rows, make_question, write_forum


def test_reads_json_lines_with_mixed_owner_id_types(spark, tmp_path):
    # The last document is intentionally truncated.
    (tmp_path / "answers.json").write_text(
        '{"Id":1,"OwnerUserId":83}\n{"Id":2,"OwnerUserId":"NA"}\n{"Id":3'
    )
    answers_df = Forum(spark, Source(str(tmp_path), format="json")).answers()
    assert_rows(answers_df.select("answer_id", "user_id"), [(1, 83), (2, None)])


def test_loads_documents_with_inferred_schema(spark, tmp_path):
    # The last document is intentionally truncated.
    payloads = [
        '{"Id":1,"Owner":83,"Weight":1,"a.b":true}',
        '{"Id":2,"Owner":"NA","Weight":0.5,"id":[1]}',
        '{"Id":3',
    ]
    data_dir = write_forum(
        tmp_path,
        post_documents=[
            (f"d{n}", "answers", payload) for n, payload in enumerate(payloads)
        ],
    )
    loaded_df = loading.inferred_schema_scan(spark, data_dir)
    assert loaded_df.columns == [
        "doc_id",
        "Id",
        "Owner",
        "Weight",
        "a.b",
        "id_",
        "other_fields",
    ]
    assert_rows(
        loaded_df,
        [
            ("d0", 1, "83", 1.0, True, None, None),
            ("d1", 2, "NA", 0.5, None, "[1]", None),
        ],
    )


def test_loads_thousands_of_extra_fields_without_data_loss(spark, tmp_path):
    documents = [
        (f"d{n}", "answers", f'{{"Id":{n},"stray{n}":[{n}]}}') for n in range(2000)
    ]
    loaded_df = loading.inferred_schema_scan(
        spark, write_forum(tmp_path, post_documents=documents), max_columns=1
    )
    assert_rows(loaded_df, [(f"d{n}", n, f'{{"stray{n}":[{n}]}}') for n in range(2000)])


def test_parses_documents_with_duplicate_json_keys(spark, tmp_path):
    nested_json = '{"Id":1,"Score":2,"Extra":{"k":1,"k":2}}'
    # The last document intentionally has trailing text.
    payloads = [
        nested_json,
        '{"Id":0, "Score":"\\":", "\\u0049d" :2}',
        f"{nested_json} x",
    ]
    data_dir = write_forum(
        tmp_path,
        post_documents=[
            (f"d{n}", "answers", payload) for n, payload in enumerate(payloads)
        ],
    )
    assert_rows(
        loading.load_document_collections(spark, data_dir).select("id", "score"),
        [(1, 2), (2, None)],
    )
    assert_rows(
        loading.inferred_schema_scan(spark, data_dir).select("Extra"),
        [('{"k":1,"k":2}',), (None,)],
    )
    outcomes_df = streams.stream_document_ingest(spark, data_dir).select(
        "doc_id", "outcome"
    )
    assert_rows(outcomes_df, [("d0", "answer"), ("d1", "answer"), ("d2", "broken")])


def test_batch_and_streaming_jobs_tolerate_malformed_dump(spark, tmp_path):
    # The malformed data in this dump is synthetic.
    (tmp_path / "questions.csv").write_text("Score,Id,Body\nNA,1,Go\n5,2,Go\nshort\n")
    source = Source(str(tmp_path), format="csv")
    assert_rows(
        loading.clean_questions(spark, source).select("question_id", "score"),
        [(1, None), (2, 5)],
    )
    assert_rows(
        streams.stream_language_mentions(spark, source).select("language", "mentions"),
        [("Go", 2)],
    )


def test_sql_over_view_runs_custom_statement(spark, tmp_path):
    answers = [
        make_answer(1, 1, "1"),
        make_answer(2, 1, "1"),
        make_answer(3, 1, "2", score=501),
        make_answer(4, 1, "3", score=500),
    ]
    statement = """SELECT user_id, count(*) AS answers, sum(score) AS points FROM clean_answers
                   GROUP BY user_id HAVING answers > 1 OR points > 500"""
    result_df = loading.sql_over_view(
        spark, write_forum(tmp_path, answers=answers), statement=statement
    )
    assert_rows(result_df, [(1, 2, 0), (2, 1, 501)])


def test_reads_posts_from_delimited_dump(spark, tmp_path):
    question = make_question(1, title="T", body='Rust,\t"Go"\r\nand Go')
    data_dir = write_forum(tmp_path, questions=[question])
    write_dump(
        Forum(spark, data_dir).raw("questions"),
        "questions",
        f"{data_dir}/questions.tsv",
        "tsv",
    )
    assert_rows(
        Forum(spark, Source(data_dir, format="tsv")).raw("questions"), [question]
    )


def test_reads_posts_from_connector_by_collection_name(spark):
    class Reader(DataSourceReader):
        def __init__(self, document, fields):
            self.row = tuple(document.get(field) for field in fields)

        def read(self, partition):
            yield self.row

    class DocumentStore(DataSource):
        """Stub connector for a document database."""

        def reader(self, schema):
            document = {
                "Id": 1,
                "Title": self.options["collection"],
                "Body": self.options["database"],
            }
            return Reader(document, schema.names)

    spark.dataSource.register(DocumentStore)
    source = Source(
        format="DocumentStore",
        options={"database": "forum"},
        location_option="collection",
    )
    assert_rows(
        Forum(spark, source).raw("questions"),
        [(1, None, None, None, None, "questions", "forum")],
    )
