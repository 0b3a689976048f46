"""Recommend users to invite to answer a question.

Recommendations use two question features: the language and the asker. A user's affinity for a feature value is
their time-decayed share of past answers to questions with that value. A user's score for a question is the
maximum of the two affinities. The top users for a question are therefore among the top users for one of its two
features, which avoids a cross join of questions and users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    struct,
)

from askmill.operators.cleaning import drop_missing
from askmill.operators.ordered import top_per_group
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint

_HALF_LIFE_DAYS = 180
# Smoothing prior: assume this many additional recent answers from other users, to discount small samples.
_PRIOR_ANSWERS = 20
_FEATURE_KEY = ["reason", "value"]


def build_question_features(questions: DataFrame, languages: DataFrame) -> DataFrame:
    """Return one row per question id with its ``asker_id`` and ``predicted_language``."""
    askers = questions.groupBy("question_id").agg(F.min("user_id").alias("asker_id"))
    return languages.select("question_id", "predicted_language").join(
        askers, "question_id"
    )


def learn_affinities(question_features: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each user's ``affinity`` for every language and asker whose questions they have answered."""
    first_answers = Checkpoint(
        drop_missing(answers, "user_id", "created_on")
        .groupBy("question_id", "user_id")
        .agg(F.min("created_on").alias("created_on"))
    ).frame
    # Use the 99th percentile so that a few misdated answers do not inflate the age of all the others.
    reference_date = first_answers.agg(percentile_approx("created_on", 0.99)).first()[0]
    age_days = greatest(datediff(lit(reference_date), "created_on"), lit(0))
    enriched_answers = salted_join(
        first_answers, question_features, find_hot_keys(first_answers, "question_id")
    )
    weights = Checkpoint(
        _explode_features(
            enriched_answers.filter(~col("user_id").eqNullSafe(col("asker_id")))
        )
        .groupBy(*_FEATURE_KEY, "user_id")
        .agg(F.sum(F.pow(0.5, age_days / _HALF_LIFE_DAYS)).alias("weight"))
    ).frame
    totals = weights.groupBy(_FEATURE_KEY).agg(F.sum("weight").alias("total"))
    affinity = F.round(col("weight") / (col("total") + _PRIOR_ANSWERS), 9).alias(
        "affinity"
    )
    return salted_join(weights, totals, find_hot_keys(weights, *_FEATURE_KEY)).select(
        *_FEATURE_KEY, "user_id", affinity
    )


def recommend_answerers(
    question_features: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` users per question, excluding its asker, each with their highest-affinity feature."""
    order_by = [desc("affinity"), "user_id"]
    # Keep one extra candidate in case the question's asker is among them.
    top_users = top_per_group(affinities, _FEATURE_KEY, order_by, top_n + 1).drop(
        "place"
    )
    exploded_features = _explode_features(question_features)
    candidates = (
        salted_join(
            exploded_features,
            top_users,
            find_hot_keys(exploded_features, *_FEATURE_KEY),
        )
        .filter(~col("user_id").eqNullSafe(col("asker_id")))
        .groupBy("question_id", "user_id")
        .agg(F.max(struct("affinity", "reason")).alias("best"))
        .select("question_id", "user_id", "best.*")
    )
    ranked = top_per_group(candidates, ["question_id"], order_by, top_n)
    return ranked.select("question_id", "place", "user_id", "affinity", "reason")


def _explode_features(df: DataFrame) -> DataFrame:
    features = create_map(
        lit("language"),
        "predicted_language",
        lit("asker"),
        col("asker_id").cast("string"),
    )
    return df.select("*", explode(features).alias(*_FEATURE_KEY)).filter(
        col("value").isNotNull()
    )
