"""Group rows into connected components from edges between their distinct values."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsieve.llm.frames import materialise
from fleetsieve.operators.components import connected_components
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


class UnionFind:
    """Task-local union-find, used to emit one edge per node instead of all matching pairs."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each node's root, the smallest node in its component."""
        current = self._parents[nodes].copy()
        while ((parents := self._parents[current]) != current).any():
            self._parents[current] = self._parents[parents]
            current = self._parents[parents]
        self._parents[nodes] = current
        return current

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component` and `component_id` (minimum `first_id`).

    Args:
        nodes: One row per `node`, with `first_id`, the minimum ID of the rows it represents.
        edges: Edge list with columns `node` and `other`.
    """
    members = materialise(connected_components(edges).join(nodes, "node"), "linked")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    min_ids = materialise(min_ids, "components")
    labelled = salted_lookup_join(
        members, min_ids, KeySample.draw(members, ["component"]), salt_columns=["node"]
    )
    return materialise(labelled.select("node", "component", "component_id"), "labels")
