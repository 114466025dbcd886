"""Connected components, computed in memory within a task or across an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.staging import stage, stage_and_clean_up
from millrace.operators.components import find_connected_components


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``labels`` in place, so each node maps to the smallest index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels[:] = compressed


def connected_components(edges: DataFrame) -> DataFrame:
    """Run ``find_connected_components``, then clean up its intermediate tables and shuffle files."""
    return stage_and_clean_up(
        edges.sparkSession, lambda: find_connected_components(edges, stage)
    )
