"""Iterative graph algorithms over an edge list DataFrame."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillwise.operators.joins import Lookup, fits_broadcast
from tillwise.sources.workspace import (
    cached_by,
    discard,
    materialize,
    materialize_with_cleanup,
)


@contextmanager
def flow_along(
    edges: DataFrame, few_sources: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare ``edges`` (``source``, ``target``, ``weight``) for iterative message passing.

    Yields a function that maps the ``value`` of each source ``node`` to the weighted sum received by each target
    ``node``. The edges are shuffled once rather than on every iteration. Set ``few_sources`` if the source values
    are small enough to broadcast: every target then has a low in-degree, so the edges are partitioned by target.
    Otherwise they are partitioned by source, except for edges whose source is a hot key.
    """
    with ExitStack() as stack:
        if few_sources:
            edges = stack.enter_context(cached_by(edges, "target"))
        else:
            edges = materialize(edges)
        source_lookup = stack.enter_context(
            Lookup(edges, ["source"], few_sources).shuffled_once()
        )

        def propagate(values: DataFrame) -> DataFrame:
            messages = source_lookup.join(
                values.withColumnRenamed("node", "source"), "inner"
            )
            aggregated = messages.groupBy("target").agg(
                F.sum(col("value") * col("weight"))
            )
            return aggregated.toDF("node", "value")

        yield propagate


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id of its ``component``. The minimum nodes themselves are omitted.

    ``edges`` has two columns of node ids. Alternating large-star and small-star steps (Kiveris et al., 2014,
    "Connected Components in MapReduce and Beyond") turn each component into a star rooted at its minimum node.
    The number of iterations grows with the logarithm of a component's size, not with its diameter, and the
    edge count never increases.
    """
    links = materialize(
        edges.select(
            greatest(*edges.columns).alias("node"), least(*edges.columns).alias("lower")
        )
        .filter(col("node") != col("lower"))
        .distinct()
    )
    can_broadcast = fits_broadcast(links)
    while not _is_star_forest(links):
        previous = links
        links = materialize_with_cleanup(
            _small_star, _large_star(links, can_broadcast), can_broadcast
        )
        discard(previous)
    return links.withColumnRenamed("lower", "component")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(links: DataFrame, small: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "lower")
    joined = Lookup(links, ["lower"], small).join(min_neighbours)
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(links: DataFrame, small: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    links = links if small else materialize(links)
    new_node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined = Lookup(links, ["node"], small).join(_find_min_neighbours(links))
    return joined.select(
        new_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    nodes = links.unpivot([], ["node", "lower"], "side", "end")
    degrees = nodes.groupBy("end").agg(
        count("*").alias("links"), bool_or(col("side") == "node").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("links") > 1)).isEmpty()
