"""Graph analyses of the asker-answerer network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from askmill.operators.cleaning import union_posts, drop_missing
from askmill.operators.communities import find_communities
from askmill.operators.core import k_core
from askmill.operators.graph import (
    symmetrize_edges,
    connected_components,
    relabel_groups,
    page_rank,
)
from askmill.operators.skew import find_hot_keys, grid_join, salted_join
from askmill.sources.scratch import Checkpoint


def help_links(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Build directed edges from askers (``source``) to their answerers (``target``), excluding self-loops.

    The ``questions`` column counts the distinct questions for each edge.
    """

    def get_participants(posts: DataFrame, user_alias: str) -> DataFrame:
        return (
            drop_missing(posts, "user_id")
            .select("question_id", col("user_id").alias(user_alias))
            .distinct()
        )

    pairs = grid_join(
        get_participants(answers, "target"),
        get_participants(questions, "source"),
        find_hot_keys(answers, "question_id"),
        find_hot_keys(questions, "question_id"),
    )
    return (
        pairs.filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("questions"))
    )


def mutual_pairs(
    questions: DataFrame, answers: DataFrame, min_per_direction: int
) -> DataFrame:
    """Return pairs of users who have each answered at least ``min_per_direction`` of the other's questions."""
    is_forward = col("target") < col("source")
    question_count = col("questions")
    return (
        help_links(questions, answers)
        .groupBy(
            least("source", "target").alias("user_a"),
            greatest("source", "target").alias("user_b"),
        )
        .agg(
            F.sum(when(is_forward, question_count)).alias("a_helped_b"),
            F.sum(when(~is_forward, question_count)).alias("b_helped_a"),
        )
        .filter(
            (col("a_helped_b") >= min_per_direction)
            & (col("b_helped_a") >= min_per_direction)
        )
    )


def authority_rank(
    questions: DataFrame, answers: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank and in-degree (askers helped) for each non-isolated user in the asker-to-answerer graph."""
    edges = help_links(questions, answers).drop("questions")
    return page_rank(edges, iterations, damping).toDF(
        "user_id", "authority", "askers_helped"
    )


def help_components(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Find each user's connected component, identified by its lowest user id. Isolated users are singletons."""
    components = connected_components(symmetrize_edges(help_links(questions, answers)))
    all_users = drop_missing(union_posts(questions, answers), "user_id").select(
        col("user_id").alias("vertex")
    )
    memberships = (
        all_users.unionByName(components, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(coalesce(F.max("group"), "vertex").alias("group"))
    )
    return relabel_groups(Checkpoint(memberships).frame).toDF(
        "user_id", "component_id", "component_size"
    )


def core_members(
    questions: DataFrame, answers: DataFrame, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest set of users who each have at least ``min_degree`` neighbours in the set."""
    core = k_core(symmetrize_edges(help_links(questions, answers)), min_degree)
    return core.toDF("user_id", "core_neighbours", "neighbours")


def communities(
    questions: DataFrame, answers: DataFrame, tolerance: float
) -> DataFrame:
    """Find each non-isolated user's community, identified by its lowest user id.

    Edges are weighted by the number of questions on which either user answered the other. ``ties`` is a user's
    weighted degree, and ``inside_share`` is the fraction of that weight on intra-community edges.
    """
    directed_edges = help_links(questions, answers)
    edges = Checkpoint(
        directed_edges.unionByName(directed_edges.toDF("target", "source", "questions"))
        .groupBy("source", "target")
        .agg(F.sum("questions").alias("weight"))
    ).frame
    memberships = Checkpoint(relabel_groups(find_communities(edges, tolerance))).frame

    hot_keys = find_hot_keys(edges, "source")
    memberships = memberships.withColumnRenamed("vertex", "source")
    weights_by_community = (
        salted_join(edges, memberships, hot_keys)
        .groupBy(col("target").alias("source"), col("group").alias("other_group"))
        .agg(F.sum("weight").alias("weight"))
    )
    internal_weight = F.sum(
        when(col("group") == col("other_group"), col("weight")).otherwise(0)
    )
    return (
        salted_join(weights_by_community, memberships, hot_keys)
        .groupBy("source", "group", "size")
        .agg(F.sum("weight"), internal_weight / F.sum("weight"))
        .toDF("user_id", "community_id", "community_size", "ties", "inside_share")
    )
