"""Links and groups of vectors against all pairs computed directly."""

import numpy as np
import pytest

from hirescope.llm import vector_links as v


def plain(rows, least):
    """(n_links, component) by id, from every pair."""
    ok = {i: np.array(x, float) for i, x in rows
          if x and None not in x and np.isfinite(x).all() and np.any(np.array(x, float))}
    near = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least
    links = {i: [j for j in ok if j != i and near(ok[i], ok[j])] if i in ok else [] for i, _ in rows}
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            low = min([group[i], *(group[j] for j in others)])
            if low < group[i]:
                group[i], changed = low, True
    return {i: (len(links[i]), group[i]) for i, _ in rows}


def some_rows():
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(6, 16))
    near = [c + pick.normal(size=16) * s for c in centres for s in (0.05, 0.15, 0.2, 0.25, 0.3) for _ in range(8)]
    vectors = [x.astype(np.float32).tolist() for x in [*near, *pick.normal(size=(60, 16))]]
    vectors += [vectors[3]] * 40 + [[2 * x for x in vectors[3]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15,
           [1.0, 0.0], [1.0, 0.1], [1.0], [-3.0], [5.0], [1e38] * 16, [1e-38] * 16]
    return list(enumerate(vectors + odd, 100))


@pytest.mark.parametrize("shard", [v.SHARD, 9])
def test_links_equal_all_pairs(spark, shard):
    rows = some_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = v.link_vectors(vectors, shard=shard).collect()
    assert len(got) == len(rows)
    want = plain([(i, None if x is None else [None if y is None else np.float32(y) for y in x]) for i, x in rows], 0.95)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors(spark):
    assert v.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
