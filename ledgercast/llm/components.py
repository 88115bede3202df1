"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns
from ledgercast.llm.corpus import store, with_group_aggregates


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the graph to its ``component_id``, the smallest reachable id. Root nodes are omitted.

    ``pairs`` is an edge list with two id columns. The edge count never grows, and long chains shrink geometrically.
    """
    edges = (
        pairs.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        grandparents = store(
            edges.groupBy("child").min("parent").toDF("parent", "grandparent")
        )
        reparented = edges.join(grandparents, "parent", "left").selectExpr(
            "child", "coalesce(grandparent, parent) AS parent"
        )
        with_root = with_group_aggregates(
            store(reparented.distinct()), ["child"], root="min(parent)"
        )
        edges = store(
            with_root.selectExpr(
                "IF(parent = root, child, parent) AS child", "root AS parent"
            ).distinct()
        )
    return edges.toDF("doc_id", "component_id")


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``doc_id``. Root and isolated documents default to their own id."""
    joined = df.join(components, "doc_id", "left")
    return joined.selectExpr(
        "* EXCEPT (component_id)", "coalesce(component_id, doc_id) AS component_id"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child's only edge is the one to its parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*columns(tangled="any(is_child) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )
