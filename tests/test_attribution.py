"""Tree attributions equal brute-force Shapley values of the path-dependent game."""

import itertools
import math

import numpy as np

from loanlens.operators import attribution as A


def random_tree(rng, tree_id, n_features, depth):
    """Nodes (treeID, id, prediction, cover, left, right, feature, threshold) of a random full tree."""
    nodes = []

    def grow(node_id, level, cover):
        if level == depth or rng.random() < 0.2:
            nodes.append((tree_id, node_id, float(rng.normal()), cover, -1, -1, -1, None))
            return node_id + 1
        feature = int(rng.integers(0, n_features))  # features may repeat along a path
        threshold = float(rng.normal())
        share = float(rng.uniform(0.1, 0.9))
        me = node_id
        nodes.append(None)
        left = me + 1
        right = grow(left, level + 1, cover * share)
        after = grow(right, level + 1, cover * (1 - share))
        nodes[me - base[0]] = (tree_id, me, 0.0, cover, left, right, feature, threshold)
        return after

    base = [0]
    grow(0, 0, 100.0)
    return nodes


def expectation(tree, x, subset):
    by_id = {n[1]: n for n in tree}

    def walk(i):
        n = by_id[i]
        if n[4] < 0:
            return n[2]
        if n[6] in subset:
            return walk(n[4] if x[n[6]] <= n[7] else n[5])
        left, right = by_id[n[4]], by_id[n[5]]
        return (left[3] * walk(n[4]) + right[3] * walk(n[5])) / n[3]

    return walk(0)


def brute_force(trees, x, n_features):
    phi = np.zeros(n_features)
    players = range(n_features)
    for tree in trees:
        for i in players:
            others = [j for j in players if j != i]
            for size in range(n_features):
                for s in itertools.combinations(others, size):
                    wgt = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                    gain = expectation(tree, x, set(s) | {i}) - expectation(tree, x, set(s))
                    phi[i] += wgt * gain
    return phi


def test_matches_brute_force_on_random_ensembles():
    rng = np.random.default_rng(3)
    n_features, depth = 4, 3
    for trial in range(5):
        trees = [random_tree(rng, t, n_features, depth) for t in range(3)]
        nodes = [n for tree in trees for n in tree]
        tables = A.leaf_tables(nodes, n_features, depth)
        xs = rng.normal(size=(6, n_features))
        got = A.attribute(xs, tables)
        for row, x in zip(got, xs):
            want = brute_force(trees, x, n_features)
            assert np.allclose(row, want, atol=1e-10), (trial, row, want)
            margin = sum(expectation(t, x, set(range(n_features))) for t in trees)
            assert math.isclose(tables.base + row.sum(), margin, abs_tol=1e-10)


def test_leaves_of_a_branch_share_a_table():
    """Fewer look-ups a row than leaves, and still the values of the game."""
    rng = np.random.default_rng(4)
    trees = [random_tree(rng, t, 3, 5) for t in range(3)]
    tables = A.leaf_tables([n for tree in trees for n in tree], 3, 5)
    leaves = sum(n[4] < 0 for tree in trees for n in tree)
    assert 2 * len(tables.feat) < leaves
    x = rng.normal(size=(40, 3))
    assert np.allclose(A.attribute(x, tables)[:4], [brute_force(trees, row, 3) for row in x[:4]], atol=1e-10)
    assert A.attribute(x, A.leaf_tables([(0, 0, 1.5, 9.0, -1, -1, -1, 0.0)], 3, 5)).tolist() == [[0.0] * 3] * 40
