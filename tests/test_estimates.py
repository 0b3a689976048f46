"""Check that estimates are exact on small edge-case tables and within error bounds beyond sketch capacity."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from askmill.jobs import estimates
from askmill.plans import sketches
from tests.support import assert_rows, make_question, collect_rows, run_sql, write_forum


def test_distinct_posters(spark):
    posts = spark.range(600_000).selectExpr(
        "CAST(id % 3 * 100000 + id DIV 3 AS int) AS user_id",
        "add_months(DATE '2008-11-05', id % 3) AS created_on",
    )
    estimated = collect_rows(
        sketches.distinct_posters(sketches.monthly_poster_summaries(posts))
    )
    actual = {
        (grain, str(start)): (count, users) for grain, start, count, users in estimated
    }
    assert len(actual) == 6
    assert actual["month", "2008-12-01"] == (200_000, pytest.approx(200_000, rel=0.03))
    assert actual["year", "2008-01-01"] == (400_000, pytest.approx(300_000, rel=0.03))
    assert actual["all", "None"] == (600_000, pytest.approx(400_000, rel=0.03))


def test_incremental_run_upserts_monthly_summaries(spark, tmp_path):
    for month, users in (("01", "12"), ("02", "9"), ("02", "23")):
        questions = [
            make_question(1, user, f"2008-{month}-01T00:00:00Z") for user in users
        ]
        folder = write_forum(tmp_path / users, questions=questions)
        periods = estimates.approx_distinct_posters(
            spark, folder, output=str(tmp_path / "summaries")
        )
    assert_rows(periods.filter("grain = 'all'"), [("all", None, 4, 3)])


def test_delay_quantiles(spark):
    asked_at = "TIMESTAMP '2008-12-31 23:59:59Z'"
    questions = spark.range(1000).selectExpr(
        "id AS question_id", f"{asked_at} AS created_at"
    )
    answers = spark.range(-50, 200_000).selectExpr(
        "if(id % 3 = 0, 0, pmod(id, 1000)) AS question_id",
        f"timestampadd(SECOND, id, {asked_at}) AS created_at",
    )
    actual = sorted(
        collect_rows(sketches.answer_delay_quantiles(questions, answers, [50, 90, 99]))
    )
    assert actual == [
        (2008, percent, 200_000, pytest.approx(2000 * percent, abs=400))
        for percent in (50, 90, 99)
    ]


def test_heavy_domains_with_long_tail(spark):
    host = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN '' "
        "WHEN id % 300 = 5 THEN 'light' ELSE string(id) END"
    )
    questions = spark.range(0, 600_000, numPartitions=6).selectExpr(
        f"concat('http://', {host}, '/') AS body"
    )
    actual = sorted(collect_rows(sketches.heavy_domains(questions, 0.01)))
    assert actual == [
        ("", pytest.approx(6000, abs=600), 600_000),
        ("hot", pytest.approx(200_000, abs=600), 600_000),
    ]


def test_heavy_domains_on_edge_cases(spark, awkward):
    exact_counts = dict(run_sql(awkward, "SELECT * FROM domain_counts")[1])
    total = sum(exact_counts.values())
    expected = [
        (domain, links, total)
        for domain, links in exact_counts.items()
        if links >= 0.0075 * total
    ]
    assert_rows(estimates.approx_heavy_domains(spark, awkward), expected)


def test_audience_overlap(spark):
    questions = spark.sql(
        "VALUES (0, 'Go'), (1, 'Go SQL'), (2, 'SQL'), (3, 'PHP') AS q (question_id, body)"
    )
    answers = spark.range(400_000).select(
        (col("id") % 4).alias("question_id"),
        col("id").cast("int").alias("user_id"),
        lit(0).alias("score"),
    )
    union_size = pytest.approx(300_000, rel=0.03)
    assert sorted(collect_rows(sketches.audience_overlap(questions, answers))) == [
        ("Go", "PHP", union_size, 0),
        ("Go", "SQL", union_size, pytest.approx(100_000, abs=9000)),
        ("PHP", "SQL", union_size, 0),
    ]


def test_distinct_posters_on_edge_cases(spark, awkward):
    sql = """SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'year'), created_on)::DATE),
                 count(*), count(DISTINCT user_id)
             FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM owned_post_scores)
             WHERE created_on IS NOT NULL GROUP BY ALL"""
    assert_rows(
        estimates.approx_distinct_posters(spark, awkward), run_sql(awkward, sql)[1]
    )


@pytest.mark.usefixtures("as_if_large")
def test_delay_quantiles_on_edge_cases(spark, awkward):
    sql = """SELECT year(asked_at), list_sort(list(date_diff('second', asked_at, created_at)))
             FROM first_answer_delay JOIN typed_answers USING (question_id)
             WHERE created_at >= asked_at GROUP BY ALL"""
    expected = [
        (year, percent, len(delays), delays[math.ceil(len(delays) * percent / 100) - 1])
        for year, delays in run_sql(awkward, sql)[1]
        for percent in (50, 90, 99)
    ]
    assert_rows(estimates.approx_answer_delay_quantiles(spark, awkward), expected)


@pytest.mark.usefixtures("as_if_large")
def test_audience_overlap_on_edge_cases(spark, awkward):
    sql = """SELECT language, list(user_id)
             FROM (SELECT question_id, unnest(languages) AS language FROM typed_questions)
             JOIN typed_answers USING (question_id) WHERE user_id IS NOT NULL GROUP BY ALL"""
    audience = {language: set(users) for language, users in run_sql(awkward, sql)[1]}
    expected = [
        (a, b, len(audience[a] | audience[b]), len(audience[a] & audience[b]))
        for a, b in combinations(sorted(audience), 2)
    ]
    assert_rows(estimates.approx_language_audience_overlap(spark, awkward), expected)
