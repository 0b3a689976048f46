"""Graph analysis jobs for the network of askers and answerers."""

from pyspark.sql import DataFrame, SparkSession

from askmill.plans import network
from askmill.sources.forum import Forum, Source


def user_authority_rank(
    spark: SparkSession,
    source: str | Source,
    *,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Rank users by authority using PageRank on the asker-to-answerer graph."""
    forum = Forum(spark, source)
    return network.authority_rank(
        forum.questions(), forum.answers(), iterations, damping
    )


def user_help_components(spark: SparkSession, source: str | Source) -> DataFrame:
    """Find the connected components of the asker-answerer graph to identify isolated user groups."""
    forum = Forum(spark, source)
    return network.help_components(forum.questions(), forum.answers())


def user_core_members(
    spark: SparkSession, source: str | Source, *, min_neighbours: int = 5
) -> DataFrame:
    """Find the k-core of the user graph, where each member has at least ``min_neighbours`` neighbours in the core."""
    forum = Forum(spark, source)
    return network.core_members(forum.questions(), forum.answers(), min_neighbours)


def user_communities(
    spark: SparkSession, source: str | Source, *, tolerance: float = 0.003
) -> DataFrame:
    """Detect communities of users who mostly answer each other's questions."""
    forum = Forum(spark, source)
    return network.communities(forum.questions(), forum.answers(), tolerance)


def mutual_answer_pairs(
    spark: SparkSession, source: str | Source, *, min_each_way: int = 2
) -> DataFrame:
    """Find pairs of users who repeatedly answer each other, to help moderators detect reputation trading."""
    forum = Forum(spark, source)
    return network.mutual_pairs(forum.questions(), forum.answers(), min_each_way)
