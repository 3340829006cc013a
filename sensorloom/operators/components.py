"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.skew import Lookup
from sensorloom.storage import materialize_to_parquet


def _relabel_nodes(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = leaders.join(df.withColumnRenamed(column, "follower"), ["follower"])
    return joined.withColumns(
        expr_columns(**{column: "coalesce(leader, follower)"})
    ).select(df.columns)


def _elect_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbours.

    A node of degree one uses its neighbour's choice instead, so a star graph contracts in one pass.
    """
    ranks = (
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS node)"
        for endpoint in "ab"
    )
    adjacency = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)",
        f"least({', '.join(ranks)}) AS best",
    )
    aggregates = named(
        choice="min(best).node", follows="if(count(*) = 1, min(neighbour), node)"
    )
    candidates = materialize_to_parquet(adjacency.groupBy("node").agg(*aggregates))
    candidate_lookup = Lookup(
        candidates.selectExpr("node AS follower", "choice AS leader")
    )
    return Lookup(
        materialize_to_parquet(
            _relabel_nodes(candidates.drop("choice"), "follows", candidate_lookup).toDF(
                "follower", "leader"
            )
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the materialised edges ``(a, b)`` with a representative node as its ``component``.

    Each pass contracts every node into its leader using a new hash seed. This removes a constant fraction
    of the nodes regardless of topology, so even a long chain takes a logarithmic number of passes,
    each on a smaller graph. Labels are then propagated through the contractions in reverse order.
    """
    contractions = []
    edges = edges.select("a", "b")
    while not contractions or not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(contractions))
        contractions.append(leaders.table.toDF("node", "component"))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter("a <> b")
        edges = materialize_to_parquet(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = contractions.pop()
    while contractions:
        labels = _relabel_nodes(
            contractions.pop(),
            "component",
            Lookup(materialize_to_parquet(labels.toDF("follower", "leader"))),
        )
    return labels
