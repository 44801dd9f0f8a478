"""Tree ensembles as node tables: prediction and exact Shapley attributions.

A model is a table of nodes (tree, node, feature, threshold, left, right,
value, cover) in log-odds, with the left branch taken when
``x[feature] <= threshold``. The same code scores a trained MLlib ensemble and
a small hand-written one.

Attributions are the path-dependent tree Shapley values (Lundberg, Erion and
Lee, 2018). Each leaf contributes a product game over the distinct features
on its path: with ``z_j`` the cover share of the path's splits on feature j
and ``o_j`` whether the row follows all of them, the leaf's value for feature
j is ``v * (o_j - z_j) * sum_S w(|S|, k) prod_{i in S} o_i prod_{i not in S} z_i``
over subsets S of the other path features. That value depends only on the
row's pattern of ``o`` bits, which follows from its decisions at the splits of
the path. Neighbouring leaves share most of these splits, so they form groups
with few splits in all, and a group gets a small table of its leaves' summed
values for every pattern of decisions. Tables are built once on the driver from
the model (about 5 MB for 200 trees of depth 5; their size never depends on
data). Rows then only look their patterns up, in NumPy, one Arrow batch at a
time, in chunks sized to bound memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

# Splits that decide between the leaves of a group, its path included; only the path of a deeper leaf has more.
GROUP_SPLITS = 6


@dataclass
class TreeEnsemble:
    """Flat node arrays of all trees; leaves have feature -1."""

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    roots: np.ndarray
    n_features: int
    bias: float = 0.0
    _leaf_tables: tuple | None = field(default=None, repr=False)

    @classmethod
    def from_rows(cls, rows, n_features: int, bias: float = 0.0) -> "TreeEnsemble":
        """Build from (tree, node, feature, threshold, left, right, value, cover) rows.

        ``node``, ``left`` and ``right`` are ids local to a tree; -1 marks no child.
        """
        rows = sorted(rows, key=lambda r: (r[0], r[1]))
        index = {(r[0], r[1]): i for i, r in enumerate(rows)}
        n = len(rows)
        tree = np.array([r[0] for r in rows], dtype=np.int64)
        feature = np.array([r[2] if r[2] is not None else -1 for r in rows], dtype=np.int64)
        threshold = np.array([r[3] if r[3] is not None else 0.0 for r in rows], dtype=np.float64)
        left = np.array([index.get((r[0], r[4]), -1) for r in rows], dtype=np.int64)
        right = np.array([index.get((r[0], r[5]), -1) for r in rows], dtype=np.int64)
        value = np.array([r[6] or 0.0 for r in rows], dtype=np.float64)
        cover = np.array([r[7] or 0.0 for r in rows], dtype=np.float64)
        children = set(left[left >= 0].tolist()) | set(right[right >= 0].tolist())
        roots = np.array([i for i in range(n) if i not in children], dtype=np.int64)
        leaf = left < 0
        feature[leaf] = -1
        return cls(tree, feature, threshold, left, right, value, cover, roots, n_features, bias)

    _ARRAYS = ("tree", "feature", "threshold", "left", "right", "value", "cover", "roots")

    def to_arrays(self) -> dict:
        """Plain arrays of the ensemble, for shipping to executors."""
        out = {k: getattr(self, k) for k in self._ARRAYS}
        out["n_features"] = self.n_features
        out["bias"] = self.bias
        return out

    @classmethod
    def from_arrays(cls, arrays: dict, leaf_tables: tuple | None = None) -> "TreeEnsemble":
        ens = cls(*[arrays[k] for k in cls._ARRAYS], arrays["n_features"], arrays["bias"])
        ens._leaf_tables = leaf_tables
        return ens

    def node_rows(self) -> list[tuple]:
        """Rows for the node table, with tree-local ids."""
        local = np.zeros(len(self.tree), dtype=np.int64)
        for t in np.unique(self.tree):
            idx = np.where(self.tree == t)[0]
            local[idx] = np.arange(len(idx))
        out = []
        for i in range(len(self.tree)):
            lf, rt = self.left[i], self.right[i]
            out.append(
                (
                    int(self.tree[i]),
                    int(local[i]),
                    int(self.feature[i]),
                    float(self.threshold[i]),
                    int(local[lf]) if lf >= 0 else -1,
                    int(local[rt]) if rt >= 0 else -1,
                    float(self.value[i]),
                    float(self.cover[i]),
                )
            )
        return out

    # ------------------------------------------------------------- prediction

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf index reached in every tree: shape (rows, trees)."""
        idx = np.broadcast_to(self.roots, (x.shape[0], len(self.roots))).copy()
        rows = np.arange(x.shape[0])[:, None]
        while (inner := (f := self.feature[idx]) >= 0).any():
            xv = x[rows, np.where(inner, f, 0)]
            go_left = xv <= self.threshold[idx]
            nxt = np.where(go_left, self.left[idx], self.right[idx])
            idx = np.where(inner, nxt, idx)
        return idx

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Raw log-odds: the bias plus the leaf values reached."""
        return self.bias + self.value[self.leaves_of(x)].sum(axis=1)

    def expected_margin(self) -> float:
        """Mean margin over the training data, from leaf covers."""
        total = self.bias
        for r in self.roots:
            root_cover = self.cover[r]
            leaves = np.where((self.tree == self.tree[r]) & (self.left < 0))[0]
            if root_cover > 0:
                total += float((self.value[leaves] * self.cover[leaves]).sum() / root_cover)
        return total

    # ------------------------------------------------------------ attributions

    def _paths(self):
        """For every leaf: its value and the (node, went_left) steps from the root."""
        out = []
        for r in self.roots:
            stack = [(r, [])]
            while stack:
                i, steps = stack.pop()
                if self.left[i] < 0:
                    out.append((i, steps))
                    continue
                stack.append((self.left[i], steps + [(i, True)]))
                stack.append((self.right[i], steps + [(i, False)]))
        return out

    def leaf_tables(self):
        """Pattern tables of groups of leaves, built once and cached on the ensemble."""
        if self._leaf_tables is None:
            self._leaf_tables = _build_leaf_tables(self)
        return self._leaf_tables

    def shap_values(self, x: np.ndarray, chunk: int | None = None) -> np.ndarray:
        """Path-dependent Shapley values, shape (rows, n_features), in log-odds.

        Per chunk of rows: every split is decided once, the decisions of each
        group's splits make its pattern, and the looked-up values are summed
        into feature columns with one matrix product.
        """
        nodes, table, slot_feature = self.leaf_tables()
        n_groups, patterns, n_slots = table.shape
        out = np.zeros((x.shape[0], self.n_features), dtype=np.float64)
        if n_groups == 0:
            return out
        # Scatter matrix from (group, slot) to feature columns.
        flat_feature = slot_feature.reshape(-1)
        scatter = np.zeros((n_groups * n_slots, self.n_features), dtype=np.float64)
        ok = flat_feature >= 0
        scatter[np.where(ok)[0], flat_feature[ok]] = 1.0
        inner = np.where(self.feature >= 0)[0]
        # A place without a node reads the last row, which never goes left.
        position = np.full(len(self.feature) + 1, len(inner), dtype=np.int64)
        position[inner] = np.arange(len(inner))
        places = position[nodes].T
        if chunk is None:
            # Keep the per-chunk lookup (rows x groups x slots doubles) near 16 MB.
            chunk = int(max(8, min(1024, (16 << 20) // (n_groups * n_slots * 8))))
        flat_table = table.reshape(-1, n_slots)
        base = (np.arange(n_groups) * patterns)[None, :]
        kind = np.min_scalar_type(patterns - 1)
        for start in range(0, x.shape[0], chunk):
            xb = x[start : start + chunk]
            goes_left = np.zeros((len(inner) + 1, len(xb)), dtype=kind)
            goes_left[:-1] = xb.T[self.feature[inner]] <= self.threshold[inner, None]
            pattern = np.zeros((n_groups, len(xb)), dtype=kind)
            for bit, place in enumerate(places):
                pattern |= goes_left[place] << kind.type(bit)
            contrib = np.take(flat_table, base + pattern.T, axis=0)  # rows x groups x slots
            out[start : start + chunk] = contrib.reshape(len(xb), -1) @ scatter
        return out


def _shapley_weights(k: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(k - 1 - s) / math.factorial(k) for s in range(k)])


def _leaf_groups(ens: TreeEnsemble) -> list[list[tuple]]:
    """Leaves with their paths, in groups of neighbours with few splits in all."""
    groups: list[list[tuple]] = []
    for path in ens._paths():
        splits = {node for node, _ in path[1]}
        if groups and ens.tree[groups[-1][0][0]] == ens.tree[path[0]]:
            splits |= {node for _, steps in groups[-1] for node, _ in steps}
            if len(splits) <= GROUP_SPLITS:
                groups[-1].append(path)
                continue
        groups.append([path])
    return [group for group in groups if group[0][1]]


def _leaf_values(ens: TreeEnsemble, leaf: int, steps: list[tuple]) -> tuple[list[int], np.ndarray]:
    """The features of a leaf's path, and their values for every pattern of features that the row follows."""
    share: dict[int, float] = {}
    for node, went_left in steps:
        child = ens.left[node] if went_left else ens.right[node]
        part = ens.cover[child] / ens.cover[node] if ens.cover[node] > 0 else 0.0
        share[int(ens.feature[node])] = share.get(int(ens.feature[node]), 1.0) * part
    k, z = len(share), np.array(list(share.values()))
    w = _shapley_weights(k)
    o = ((np.arange(2**k)[:, None] >> np.arange(k)[None, :]) & 1).astype(np.float64)
    values = np.empty((2**k, k))
    for j in range(k):
        coeffs = np.zeros((2**k, k), dtype=np.float64)
        coeffs[:, 0] = 1.0
        for i in range(k):
            if i == j:
                continue
            shifted = np.zeros_like(coeffs)
            shifted[:, 1:] = coeffs[:, :-1]
            coeffs = coeffs * z[i] + shifted * o[:, i : i + 1]
        values[:, j] = ens.value[leaf] * (o[:, j] - z[j]) * (coeffs @ w)
    return list(share), values


def _build_leaf_tables(ens: TreeEnsemble):
    """Splits (-1: none), values by pattern of decisions, and features of every group of leaves."""
    groups = _leaf_groups(ens)
    splits = [list(dict.fromkeys(node for _, steps in group for node, _ in steps)) for group in groups]
    width = max(map(len, splits), default=1)
    slots = max((len({int(ens.feature[node]) for node in own}) for own in splits), default=1)
    nodes = np.full((len(groups), width), -1, dtype=np.int64)
    table = np.zeros((len(groups), 2**width, slots), dtype=np.float64)
    slot_feature = np.full((len(groups), slots), -1, dtype=np.int64)
    left = (np.arange(2**width)[:, None] >> np.arange(width)) & 1 == 1  # patterns x splits
    for g, (group, own) in enumerate(zip(groups, splits)):
        nodes[g, : len(own)] = own
        features = list(dict.fromkeys(int(ens.feature[node]) for node in own))
        slot_feature[g, : len(features)] = features
        for leaf, steps in group:
            used, values = _leaf_values(ens, leaf, steps)
            follows = np.full(2**width, 2 ** len(used) - 1)
            for node, went_left in steps:
                follows[left[:, own.index(node)] != went_left] &= ~(1 << used.index(int(ens.feature[node])))
            table[g][:, [features.index(f) for f in used]] += values[follows]
    return nodes, table, slot_feature
