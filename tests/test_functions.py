"""Test column expressions against hand-computed cases and Python's re and csv modules.

The links and malformed documents are synthetic test data.
"""

import csv
import io
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, transform

from askmill.functions.delimited import split_fields, split_records, unquote
from askmill.functions.documents import (
    get_integer_field,
    parse_document,
    extract_text_fields,
)
from askmill.functions.fields import (
    parse_date_parameter,
    parse_day_first_date,
    parse_post_date,
    parse_user_id,
)
from askmill.functions.links import extract_domains, extract_hosts, linked_question
from askmill.functions.terms import extract_terms
from askmill.functions.text import extract_error_names, truncate_text
from tests.support import collect_rows

few_large_examples = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return [value for (value,) in collect_rows(df.select(function(col("text"))))]


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_parse_user_id(spark):
    valid = {"1580": 1580, "007": 7, " \t+7\n": 7, "-1": -1, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        [None, "", "NA", "12.7", "1e3", "3000000000", "+", "7 7", "٧", "\x007"]
    )
    assert_cases(spark, parse_user_id, valid | invalid)


def test_parse_post_date(spark):
    valid = {
        "2008-08-01T23:59:59Z": date(2008, 8, 1),
        "2008-02-29T00:00:00Z": date(2008, 2, 29),
    }
    invalid = [
        None,
        "NA",
        "2008-08-01",
        "2009-02-29T00:00:00Z",
        "2008-08-01T24:00:00Z",
        "2008-08-01T23:59:60Z",
    ]
    invalid += [
        "2008-08-01T10:00:00.1Z",
        "2008-08-01T10:00:00+00:00",
        "2008-08-01T10:00:00Z\n",
    ]
    assert_cases(spark, parse_post_date, valid | dict.fromkeys(invalid))


def test_parse_day_first_date(spark):
    valid = {"02-03-2008": date(2008, 3, 2), "2-3-2008": date(2008, 3, 2)}
    assert_cases(
        spark,
        parse_day_first_date,
        valid | dict.fromkeys(["", "31-04-2008", "2008-03-02", "02-03-08"]),
    )


@pytest.mark.parametrize("text", ["", "31-04-2008", "2008-03-02", "02/03/2008"])
def test_invalid_date_parameter_raises(text):
    with pytest.raises(ValueError, match="day-month-year"):
        parse_date_parameter(text)


def test_extract_terms_matches_languages(spark):
    cases = {
        "Ruby, then Python and Python again": ["Ruby", "Python", "Python"],
        "Javascript JavaScript javascript": ["Java", "Java"],
        "Good NoSQL XHTML": ["Go", "SQL", "HTML"],
        "C++ C# C": ["C++", "C#"],
        "CSSQL": ["CSS"],
        "": [],
        None: None,
    }
    assert_cases(spark, extract_terms, cases)


def test_extract_terms_matches_languages_as_whole_words(spark):
    cases = {
        "Javascript Java": ["Javascript", "Java"],
        "JavaScript Good NoSQL PHP5 _Go C#x": [],
        "C/C++, éGoé": ["C++", "Go"],
    }
    assert_cases(spark, lambda text: extract_terms(text, whole_word=True), cases)


def test_empty_term_matches_nothing(spark):
    assert_cases(spark, lambda text: extract_terms(text, [""]), {"Java": []})


@few_large_examples
@given(
    st.lists(
        st.text("ab.\\]^-&\n😀", min_size=1, max_size=3), min_size=12, max_size=40
    ),
    st.booleans(),
)
def test_extract_terms_agrees_with_regex_alternation(spark, terms, whole_word):
    texts = [
        first + second + third
        for first, second, third in zip(terms, terms[1:], terms[2:])
    ] + [" ".join(terms)]
    alternation = "|".join(
        map(re.escape, sorted(terms, key=len, reverse=True) if whole_word else terms)
    )
    pattern = re.compile(
        rf"(?<!\w)(?:{alternation})(?!\w)" if whole_word else alternation, re.ASCII
    )
    actual = evaluate(spark, lambda text: extract_terms(text, terms, whole_word), texts)
    assert actual == [pattern.findall(text) for text in texts]


def test_extract_domains(spark):
    cases = {
        "http://a.example/x https://a.example/y": ["a.example", "a.example"],
        "http://a.example": [],
        '<a href="http://a.example">x</a>': ['a.example">x<'],
        "http://a.example and http://b.example/": ["a.example and http:"],
        "https://U@A.example:80/p": ["U@A.example:80"],
        "HTTP://a.example/": [],
        "http:///x": [""],
        "http://a.example\nx/": [],
        "http://a.example\rx/": ["a.example\rx"],
    }
    assert_cases(spark, extract_domains, cases)


def test_extract_hosts(spark):
    cases = {
        '<a href="HTTPS://me@you@WWW.www.A.example..:80">x</a>': ["www.a.example"],
        "(http://a.example) http://É.example?q": ["a.example", "É.example"],
        "http:///x http://... http://www.": ["www"],
    }
    assert_cases(spark, extract_hosts, cases)


def test_first_linked_question(spark):
    link = "https://forum.example/questions/{}/".format
    cases = {
        link("007") + link(3): 7,
        link("9" * 19) + link(3): 3,
        link(4).replace(".", "x"): None,
        "": None,
    }
    assert_cases(spark, linked_question, cases)


def test_extract_error_names(spark):
    cases = {
        "x.KlomError_2 Exception": ["KlomError", "Exception"],
        "Errors ErrorCode error": [],
        "fine": [],
    }
    assert_cases(spark, extract_error_names, cases)


def test_truncate_text_counts_code_points(spark):
    assert_cases(
        spark,
        lambda text: truncate_text(text, 5),
        {"😀" * 5: "😀" * 5, "😀" * 6: "😀😀...", None: None},
    )


def test_get_integer_field(spark):
    rejected = [
        '{"n":1.0}',
        '{"n":"1"}',
        '{"n":true}',
        '{"n":2147483648}',
        '{"N":1}',
        '{"m":{"n":1}}',
    ]
    malformed = [
        '{"n":1',
        '{"n":1,}',
        '{"n":1} x',
        '{"n":1}{}',
        '{"n":1},"0"]',
        '[{"n":1}]',
        '{"n":1,"m":NaN}',
    ]
    cases = {' {"n":-3,"m":"NA"}\n': -3} | dict.fromkeys(rejected + malformed)
    assert_cases(
        spark, lambda text: get_integer_field(parse_document(text), "n", "int"), cases
    )


def test_extract_text_fields(spark):
    cases = {
        '{"t":83}': "83",
        f'{{"t":{10**45}}}': str(10**45),
        '{"t":"NA"}': "NA",
        '{"t":""}': "",
        '{"t":null}': None,
    }
    assert_cases(
        spark,
        lambda text: extract_text_fields(text, ["t"])["t"],
        cases | {'{"é":"😀","t":-7}': "-7", '{"T":"x"}': None},
    )


def fields_of_file(text, separator=","):
    return transform(
        split_records(text, separator),
        lambda row: transform(split_fields(row, separator), unquote),
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,\t"\\\r\n😀', max_size=5), min_size=1, max_size=4),
        min_size=15,
    ),
    st.sampled_from(",\t"),
    st.sampled_from(["\n", "\r\n", "\n\n"]),
)
def test_splitting_round_trips_csv_writer_output(
    spark, records, separator, line_ending
):
    lines = []
    for record in records:
        csv.writer(line := io.StringIO(), delimiter=separator).writerow(record)
        lines.append(line.getvalue().removesuffix("\r\n"))
    assert evaluate(
        spark, lambda text: fields_of_file(text, separator), [line_ending.join(lines)]
    ) == [records]


def test_splitting_handles_stray_quotes_bom_and_large_fields(spark):
    large_field = 'x"\n' * 100_000
    texts = [
        '5" disk,a\nb,c',
        "\N{BYTE ORDER MARK}Id\n1",
        '"' + large_field.replace('"', '""') + '",b',
    ]
    assert evaluate(spark, fields_of_file, texts) == [
        [['5" disk', "a"], ["b", "c"]],
        [["Id"], ["1"]],
        [[large_field, "b"]],
    ]
