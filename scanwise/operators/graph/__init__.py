"""Graph algorithms on a materialized table of directed ``(source, target)`` edges, with no depth limit.

Each problem uses one exact algorithm, regardless of graph size. Only ``all_distances``, which computes the
transitive closure, works on node pairs; the algorithms in ``stepping`` keep one row per node and origin.
"""

from scanwise.operators.graph.doubling import all_distances
from scanwise.operators.graph.links import contract
from scanwise.operators.graph.stepping import (
    damped_scores,
    distances,
    longest_paths,
    reachable,
    strong_components,
    weak_components,
)

__all__ = [
    "all_distances",
    "contract",
    "damped_scores",
    "distances",
    "longest_paths",
    "reachable",
    "strong_components",
    "weak_components",
]
