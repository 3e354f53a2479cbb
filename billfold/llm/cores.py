"""Finds the common cores of a large cell and uses them to assign join keys to its members.

A core is the set of shingles present in most documents of a near-duplicate cluster. Two documents
that share a shingle outside all cores are joined on that shingle. Otherwise their overlap lies
entirely within the cores. Each document has one primary core, and the other document's overlap with
that core bounds how large a match there can be, so these pairs are joined by size. The choice of
cores does not affect the resulting edges, but good cores keep the join groups small.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from billfold.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

MAX_CORES = 16
# Outliers get their own core if this fraction of the sample shares a shingle outside all cores.
MIN_CLUSTER_FRACTION = 1 / 128


class Core(NamedTuple):
    """The majority shingles of a cluster.

    `hub` is the shingle set of a document close to the core. `crowd` is the cluster label: the id
    of a document that the hub is connected to.
    """

    shingles: np.ndarray
    hub: np.ndarray
    crowd: int


class JoinRoles(NamedTuple):
    """Build-side (`hosts`) and probe-side (`visits`) flags per document `row` and join `key`."""

    row: np.ndarray
    key: np.ndarray
    hosts: np.ndarray
    visits: np.ndarray


class Block:
    """The shingle sets of a batch of documents.

    Each document's label is the id of a document it is connected to. `least` is the minimum
    Jaccard similarity for a match.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, least: Fraction):
        self.sets = sets
        self.labels = labels
        self.least = least
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        self.shingles, self.row = np.concatenate(sets), offsets_to_segment_ids(
            lengths_to_offsets(self.sizes)
        )

    def find_cores(self, is_outlier: np.ndarray) -> list[Core]:
        """Find the core of the whole block, then greedily add cores for clusters of outliers."""
        cores = []
        member_rows = np.arange(len(self.sets))
        uncovered = is_outlier[self.row]
        while True:
            shingles, counts = np.unique(
                self.shingles[np.isin(self.row, member_rows)], return_counts=True
            )
            core = shingles[2 * counts > len(member_rows)]
            overlaps = self._held(core)
            nearest = np.argmax(overlaps / (self.sizes + len(core) - overlaps))
            cores.append(Core(core, self.sets[nearest], self.labels[nearest]))

            uncovered &= ~np.isin(self.shingles, core)
            shingles, counts = np.unique(self.shingles[uncovered], return_counts=True)
            if len(cores) == MAX_CORES or counts.max(initial=0) < max(
                MIN_CLUSTER_FRACTION * len(self.sets), 2
            ):
                return cores
            member_rows = self.row[
                uncovered & (self.shingles == shingles[counts.argmax()])
            ]

    def crowds(self, cores: list[Core]) -> np.ndarray:
        """Return the labels, using a core's cluster label for documents connected to its hub."""
        cluster_labels = self.labels.copy()
        core_labels = [core.crowd for core in cores]
        for core in cores:
            matches_hub = self.sizes + len(core.hub) <= self._room(self._held(core.hub))
            reaches_hub = np.isin(self.labels, self.labels[matches_hub])
            cluster_labels[reaches_hub & ~np.isin(cluster_labels, core_labels)] = (
                core.crowd
            )
        return cluster_labels

    def roles(self, cores: list[Core], cluster_labels: np.ndarray) -> JoinRoles:
        """Return join roles that pair each document with all potential matches outside its cluster.

        The result is sorted by row. For shingle keys, only outliers are put on the probe side here.
        Which clusters must also probe depends on the other documents with the same key.
        """
        in_cluster = cluster_labels[:, None] == [core.crowd for core in cores]
        is_outlier = ~in_cluster.any(axis=1)
        is_non_core = ~np.isin(
            self.shingles, np.concatenate([core.shingles for core in cores])
        )
        row = self.row[is_non_core]
        parts = [
            JoinRoles(
                row,
                self.shingles[is_non_core],
                np.ones(len(row), bool),
                is_outlier[row],
            )
        ]

        core_overlaps = np.column_stack([self._held(core.shingles) for core in cores])
        core_scores = np.where(in_cluster | is_outlier[:, None], core_overlaps, -1)
        # A build-side document may also match on shingles in other cores, so discount its size.
        other_core_overlap = (
            self.sizes
            - np.bincount(row, minlength=len(cluster_labels))
            - core_scores.max(axis=1)
        )
        build_size = self.sizes + self._room(-other_core_overlap)
        for core_index, core in enumerate(cores):
            n_bits = (
                self._room(len(core.shingles)) - len(core.shingles) + 1
            ).bit_length()
            max_match_size = self._room(core_overlaps[:, core_index]) - self.sizes
            is_build = core_scores.argmax(axis=1) == core_index
            is_probe = ~in_cluster[:, core_index]
            parts.append(
                _assign_roles_by_size(
                    core_index, n_bits, is_build, build_size.clip(0), hosts=True
                )
            )
            parts.append(
                _assign_roles_by_size(
                    core_index,
                    n_bits,
                    is_probe,
                    max_match_size.clip(0) + 1,
                    hosts=False,
                )
            )

        roles = JoinRoles(*map(np.concatenate, zip(*parts, strict=True)))
        order = np.argsort(roles.row, kind="stable")
        return JoinRoles(*(values[order] for values in roles))

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row[np.isin(self.shingles, shingles)], minlength=len(self.sets)
        )

    def _room(self, overlap):
        """Return the maximum combined size of two matching sets that share `overlap` shingles."""
        return overlap * self.least.denominator // self.least.numerator + overlap


def _assign_roles_by_size(
    core_index: int, n_bits: int, row_mask: np.ndarray, sizes: np.ndarray, hosts: bool
):
    """Encode `build size < probe size` as equi-join keys that match each such pair exactly once.

    At the most significant bit where two sizes differ, the smaller has a 0 and the larger a 1.
    `hosts` is true for the build side and false for the probe side.
    """
    is_zero = sizes[:, None] >> np.arange(n_bits) & 1 == 0
    row, bit = np.nonzero(row_mask[:, None] & (is_zero == hosts))
    key = ((sizes[row] >> bit | 1) << bit) * MAX_CORES + core_index
    return JoinRoles(row, key, np.full(len(row), hosts), np.full(len(row), not hosts))
