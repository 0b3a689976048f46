"""Predict answer scores with an additive model of three effects, each fitted to the previous stage's residuals.

The effects are answer delay, author and question text. Scores are long-tailed, so the effects are summed
on a signed log scale. Author effects are stored as a table because there is one per user.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from askmill.functions.periods import seconds_between
from askmill.models.texts import (
    OPENING_WORD,
    UNTIL_CONVERGED,
    fit_on_words,
    or_else,
    training_rows,
    word_presence,
)
from askmill.operators.skew import find_hot_keys, salted_join

PREDICTION_SCHEMA = "answer_id bigint, score int, predicted_score double"

# Pseudo-count of zero-residual answers added per author, to shrink author effects toward zero.
_AUTHOR_PRIOR = 4


def build_answer_examples(answers: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate answers by id and add delay features.

    Keeps each answer's earliest version and highest score. Answers with no id, timestamp or score are dropped.
    """
    earliest = F.min(
        struct(
            col("created_at").isNull(),
            "created_at",
            "created_on",
            "user_id",
            "question_id",
        )
    )
    deduplicated = (
        answers.filter(col("answer_id").isNotNull())
        .groupBy("answer_id")
        .agg(earliest.alias("first"), F.max("score").alias("score"))
        .select(
            "answer_id",
            "score",
            "first.created_at",
            "first.created_on",
            "first.user_id",
            "first.question_id",
        )
        .dropna(subset=["created_at", "score"])
    )
    delay = seconds_between("asked_at", "created_at")
    question_times = texts.select("question_id", "asked_at")
    joined = salted_join(
        deduplicated, question_times, find_hot_keys(answers, "question_id"), "left"
    )
    return joined.withColumns(
        {
            "log_delay": when(delay >= 0, log1p(delay)).otherwise(0.0),
            "delay_unknown": when(delay >= 0, 0.0).otherwise(1.0),
        }
    ).drop("asked_at", "created_at")


def train(examples: DataFrame, texts: DataFrame, folder: str) -> None:
    """Train on :func:`build_answer_examples` and ``question_texts`` output and save the model to a new directory.

    With no training examples, the model predicts 0.
    """
    examples = or_else(
        examples, {"answer_id": 0, "score": 0, "log_delay": 0.0, "delay_unknown": 1.0}
    )
    examples = examples.withColumn(
        "label", signum("score") * log1p(F.abs(col("score").cast("double")))
    )
    assembler = VectorAssembler(
        inputCols=["log_delay", "delay_unknown"], outputCol="features"
    )
    timing_regressor = LinearRegression(
        predictionCol="timing_effect", regParam=1e-4, solver="normal"
    )
    Pipeline(stages=[assembler, timing_regressor]).fit(
        training_rows(examples, "answer_id")
    ).save(f"{folder}/timing")

    with_timing = _with_timing_effect(examples, folder)
    author_effect = F.sum(col("label") - col("timing_effect")) / (
        count("*") + _AUTHOR_PRIOR
    )
    with_timing.groupBy("user_id").agg(
        author_effect.alias("author_effect")
    ).write.parquet(f"{folder}/authors")

    residuals = (
        _with_author_effect(with_timing, folder)
        .groupBy("question_id")
        .agg(
            avg(col("label") - col("timing_effect") - col("author_effect")).alias(
                "label"
            )
        )
        .join(texts.select("question_id", "text"), "question_id", "left")
        .fillna({"text": OPENING_WORD})
    )
    text_regressor = LinearRegression(
        regParam=0.005, elasticNetParam=0.5, standardization=False, **UNTIL_CONVERGED
    )
    text_regressor.setPredictionCol("text_effect")
    fit_on_words(residuals, word_presence(), text_regressor).save(f"{folder}/text")


def predict(examples: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Return each answer's actual score and its ``predicted_score`` from the saved model."""
    # Score each question's text once, then join only the resulting effect to its answers.
    answered = texts.join(examples.select("question_id").distinct(), "question_id")
    text_effects = (
        PipelineModel.load(f"{folder}/text")
        .transform(answered)
        .select("question_id", "text_effect")
    )
    scored = _with_author_effect(_with_timing_effect(examples, folder), folder)
    total_effect = (
        col("timing_effect") + col("author_effect") + coalesce("text_effect", lit(0.0))
    )
    return salted_join(
        scored, text_effects, find_hot_keys(examples, "question_id"), "left"
    ).select(
        "answer_id",
        "score",
        (signum(total_effect) * expm1(F.abs(total_effect))).alias("predicted_score"),
    )


def _with_timing_effect(examples: DataFrame, folder: str) -> DataFrame:
    return PipelineModel.load(f"{folder}/timing").transform(examples).drop("features")


def _with_author_effect(examples: DataFrame, folder: str) -> DataFrame:
    authors = examples.sparkSession.read.schema(
        "user_id int, author_effect double"
    ).parquet(f"{folder}/authors")
    return salted_join(
        examples, authors, find_hot_keys(examples, "user_id"), "left"
    ).fillna({"author_effect": 0.0})
