"""Executor-side NumPy kernels for iterative algorithms that Spark expressions cannot express."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def follow_links(links: pd.DataFrame) -> pd.DataFrame:
    """Find each node's `root` by pointer jumping. The (node, parent) links must be acyclic."""
    nodes = links.node.to_numpy()
    parents = links.parent.to_numpy()
    parent_idx = pd.Index(nodes).get_indexer(parents)
    ancestor_idx = np.where(parent_idx < 0, np.arange(len(nodes)), parent_idx)
    while not np.array_equal(next_idx := ancestor_idx[ancestor_idx], ancestor_idx):
        ancestor_idx = next_idx
    return pd.DataFrame({"node": nodes, "root": parents[ancestor_idx]})


def simulate_journeys(
    departures: pd.DataFrame, crossings: pd.DataFrame, slot_s: int
) -> pd.DataFrame:
    """Simulate travel times for one carriageway stage by stage, vectorized over departures.

    A stage's duration is the `seconds` value in `crossings` for the slot in which it is entered,
    falling back to the stage's entry in the carriageway's `usual_seconds`.
    """
    if departures.empty:
        return pd.DataFrame()
    depart_s = departures.depart_s.to_numpy()
    baseline_durations = departures.usual_seconds.iloc[0]
    first_slot = depart_s.min() // slot_s
    # An extra row of zeros is the sentinel for all slots after the last observed one.
    observed = np.zeros(
        (crossings.slot.max() - first_slot + 2, len(baseline_durations)), np.int64
    )
    observed[crossings.slot - first_slot, crossings.stage] = crossings.seconds

    current_s = depart_s.copy()
    n_observed = np.zeros(len(current_s), np.int32)
    for stage, baseline_s in enumerate(baseline_durations):
        observed_s = observed[
            np.minimum(current_s // slot_s - first_slot, len(observed) - 1), stage
        ]
        n_observed += observed_s > 0
        current_s += np.where(observed_s > 0, observed_s, baseline_s)
    return departures[["xway", "dir", "depart_s"]].assign(
        travel_s=current_s - depart_s, n_observed=n_observed
    )
