"""Title recommendations using cluster-based collaborative filtering.

Members are grouped into a fixed number of clusters, and a title's score is the share of a cluster's members who
rented it. There is no title-title or member-title cross join, so the cost is linear in the number of rentals.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zip_with,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint, checkpoint_with_metric
from tallyhouse.operators.ordered import first_per_key, number_rows
from tallyhouse.plans.rental.tables import MEMBER_DVD_KEY

# Smoothing prior: pseudo-members per cluster who rent at the global rate, which stabilizes small clusters' scores.
PRIOR_MEMBERS = 20

RANKS_PER_BLOCK = 10_000


class ClusterModel(NamedTuple):
    """Cluster assignments and per-cluster title scores.

    ``members`` has each member's cluster ID (``taste``), number of ``titles``, and ``weight`` in the cluster's scores.
    ``titles`` has the share of members who rented each title, both ``overall`` and per cluster (``scores``).
    """

    members: DataFrame
    titles: DataFrame


def cluster_members(
    history: DataFrame, num_clusters: int, num_iterations: int
) -> ClusterModel:
    """Cluster members from distinct (member, title) pairs, reassigning them ``num_iterations`` times."""
    model = _fit_cluster_scores(
        history, _initialize_clusters(history, num_clusters), num_clusters
    )
    for _ in range(num_iterations):
        model = _fit_cluster_scores(
            history, _reassign_clusters(history, model, num_clusters), num_clusters
        )
    return model


def recommend_titles(
    rentals: DataFrame,
    dvds: DataFrame,
    top_k: int = 5,
    num_clusters: int = 12,
    num_iterations: int = 1,
) -> DataFrame:
    """Return each member's ``top_k`` highest-scoring in-stock titles among those rented only by other members.

    The result is exact: for a member who has rented n titles, it lies within their cluster's top n + ``top_k``.
    """
    history = checkpoint(rentals.select(*MEMBER_DVD_KEY).dropna().distinct())
    model = cluster_members(history, num_clusters, num_iterations)
    in_stock = model.titles.join(
        dvds.filter(col("dvd_quantity_on_hand") >= 1), "dvd_id", "left_semi"
    )
    scored = in_stock.select("dvd_id", posexplode("scores").alias("taste", "score"))
    rankings = number_rows(scored, ["taste"], [desc("score"), "dvd_id"], "chart_place")
    candidates = lookup_join(
        _candidate_ranks(model.members, top_k), rankings, ["taste", "chart_place"]
    )
    unseen = candidates.join(history, list(MEMBER_DVD_KEY), "left_anti")
    recommendations = first_per_key(
        unseen, ["member_id"], ["chart_place"], top_k, "place"
    )
    return recommendations.select("member_id", "place", "dvd_id", "score")


def _initialize_clusters(history: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per top rented title, and assign each member to the least popular seed they rented."""
    seed_titles = (
        history.groupBy("dvd_id")
        .count()
        .orderBy(desc("count"), "dvd_id")
        .take(num_clusters)
    )
    position = array_position(
        lit([row.dvd_id for row in seed_titles]).cast("array<bigint>"), col("dvd_id")
    )
    cluster_id = F.max(when(position > 0, position - 1)).cast("int")
    return history.groupBy("member_id").agg(
        cluster_id.alias("taste"), count("*").alias("titles")
    )


def _fit_cluster_scores(
    history: DataFrame, members: DataFrame, num_clusters: int
) -> ClusterModel:
    """Compute smoothed title scores for the given cluster assignments."""
    cluster_counts = array(
        *(expr(f"count_if(taste = {cluster_id})") for cluster_id in range(num_clusters))
    )
    members, (*cluster_sizes, total_members) = checkpoint_with_metric(
        members, array_append(cluster_counts, count("*"))
    )
    weights = lit([1 / (size + PRIOR_MEMBERS) for size in cluster_sizes])
    scores = zip_with(
        "renters",
        weights,
        lambda n, weight: (n + PRIOR_MEMBERS * col("overall")) * weight,
    )
    titles = (
        lookup_join(history, members, ["member_id"])
        .groupBy("dvd_id")
        .agg(
            (count("*") / total_members).alias("overall"),
            cluster_counts.alias("renters"),
        )
        .select("dvd_id", "overall", scores.alias("scores"))
    )
    return ClusterModel(members.withColumn("weight", get(weights, "taste")), titles)


def _reassign_clusters(
    history: DataFrame, model: ClusterModel, num_clusters: int
) -> DataFrame:
    """Assign each member to the cluster with the highest total lift on their titles, excluding their own weight."""
    lifts = (
        expr(f"sum((scores[{n}] - if(taste <=> {n}, weight, 0)) / overall)")
        for n in range(num_clusters)
    )
    best_cluster = (array_position("lifts", array_max("lifts")) - 1).cast("int")
    return (
        lookup_join(
            lookup_join(history, model.members, ["member_id"]), model.titles, ["dvd_id"]
        )
        .groupBy("member_id")
        .agg(array(*lifts).alias("lifts"), count("*").alias("titles"))
        .select("member_id", best_cluster.alias("taste"), "titles")
    )


def _candidate_ranks(members: DataFrame, top_k: int) -> DataFrame:
    """Generate each member's candidate ranks, in blocks so that very long ranges are spread across tasks."""
    max_rank = col("titles") + top_k
    blocks = members.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
    )
    block_ranks = sequence("start", least(col("start") + RANKS_PER_BLOCK - 1, max_rank))
    return blocks.repartition("member_id", "start").withColumn(
        "chart_place", explode(block_ranks)
    )
