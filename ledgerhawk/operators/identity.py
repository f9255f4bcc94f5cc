"""Identity clusters: clients linked, directly or through others, by a passport or a phone.

The graph is bipartite -- clients on one side, shared identifiers (a passport
or a phone's digits) on the other.  Each client is linked with the least
client that holds the same identifier, so a group costs one link per client,
never one per pair, and the clusters are the links' connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import phone_digits
from ledgerhawk.operators.components import connected_components


def identity_edges(client_dumps: DataFrame) -> DataFrame:
    by_passport = client_dumps.where(F.col("passport_num").isNotNull()).select(
        "client_id", F.concat(F.lit("p:"), F.col("passport_num")).alias("ident")
    )
    by_phone = client_dumps.select("client_id", phone_digits("phone").alias("d")).where(F.col("d").isNotNull()).select(
        "client_id", F.concat(F.lit("t:"), F.col("d")).alias("ident")
    )
    return by_passport.unionByName(by_phone).distinct()


def identity_clusters(client_dumps: DataFrame) -> DataFrame:
    """Clusters of two clients or more: client_id, cluster_id (its least client_id) and cluster_size."""
    edges = identity_edges(client_dumps)
    least = edges.groupBy("ident").agg(F.min("client_id").alias("a"))
    found = connected_components(edges.join(least, "ident").select("a", F.col("client_id").alias("b")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size")
