"""Data quality checks on the raw collections: missing or unparseable values, invalid answers and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from askmill.functions.fields import parse_post_date, parse_post_time, parse_user_id
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.plans.questions import question_creation_times

# Placeholder the source dump uses for values that do not apply.
NOT_AVAILABLE = "NA"

_PARSERS = {
    "owneruserid": parse_user_id,
    "creationdate": parse_post_date,
    "closeddate": parse_post_date,
}


def audit_fields(raw_df: DataFrame, collection_name: str) -> DataFrame:
    """Count null, ``NA`` and other unparseable values for each column in a single scan."""
    field_stats = []
    for name, data_type in raw_df.dtypes:
        value = col(name)
        is_na = value == NOT_AVAILABLE if data_type == "string" else lit(False)
        is_unparseable = (
            when(~is_na, _PARSERS[name](value).isNull())
            if name in _PARSERS
            else lit(False)
        )
        field_stats.append(
            struct(
                lit(name).alias("field_name"),
                count("*").alias("total"),
                count_if(value.isNull()).alias("nulls"),
                count_if(is_na).alias("na_values"),
                count_if(is_unparseable).alias("unreadable"),
            )
        )
    counts = raw_df.agg(array(*field_stats).alias("fields"))
    return counts.select(
        lit(collection_name).alias("collection_name"), inline("fields")
    )


def answer_verdicts(questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each raw answer row: the first failed validation check, or ``ok``."""
    parents = (
        question_creation_times(questions)
        .toDF("parentid", "asked_at")
        .withColumn("has_question", lit(True))
    )
    validation_status = (
        when(col("id").isNull(), "no_id")
        .when(col("parentid").isNull(), "no_parent")
        .when(col("has_question").isNull(), "orphan")
        .when(col("answered_at").isNull(), "bad_date")
        .when(col("answered_at") < col("asked_at"), "before_question")
        .otherwise("ok")
    )
    return (
        salted_join(
            raw_answers, parents, find_hot_keys(raw_answers, "parentid"), "left"
        )
        .withColumn("answered_at", parse_post_time(col("creationdate")))
        .select(*raw_answers.columns, validation_status.alias("verdict"))
    )


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows, adding ``copies`` (identical rows) and ``versions`` (distinct rows with the same id)."""
    deduplicated = raw_df.groupBy(raw_df.columns).agg(count("*").alias("copies"))
    # Counting on ``copies`` instead of rows lets both sides of the join reuse one shuffle of the collection.
    version_counts = deduplicated.groupBy("id").agg(
        count_if(col("copies") > 0).alias("versions")
    )
    joined = salted_join(
        deduplicated,
        version_counts.filter("versions > 1"),
        find_hot_keys(raw_df, "id"),
        "left",
        nulls_match=True,
    )
    return joined.withColumn(
        "versions", when(col("id").isNotNull(), col("versions"))
    ).fillna({"versions": 1})
