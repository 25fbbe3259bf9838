import numpy as np

from tillbook.llm.count_tree import link_overlapping
from tillbook.llm.jaccard_join import _group_counts, _levels, _points

RNG = np.random.default_rng(3)


def shingles(n):
    return RNG.integers(0, 2 ** 64, n, np.uint64)


def test_long_texts_that_share_a_passage_are_told_apart_by_the_bound():
    """Unrelated sets of 5,000 shingles, 60 of them in common."""
    passage = shingles(60)
    sets = [np.unique(np.concatenate([passage, shingles(4940)])) for _ in range(60)]
    level = _levels(len(sets[0]), 80)[0]
    none = np.zeros(len(sets), bool)
    points = _points([_group_counts(s, level) for s in sets], none, level)
    roots = link_overlapping(points, np.full(len(sets), -1), none, 80, 100).refresh()
    assert roots.tolist() == list(range(len(sets)))


def test_links_equal_all_pairs():
    """Sets of sizes around a change of level, some of them near copies."""
    base = [shingles(n) for n in (900, 1000, 1020, 1030, 1100, 1250, 1300) for _ in range(3)]
    sets = base + [s[:int(len(s) * keep)] for s in base for keep in (0.79, 0.81, 0.99)]
    similar = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets])
    want = np.arange(len(sets))
    for _ in sets:
        want = np.array([want[row].min() for row in similar])
    got = np.arange(len(sets))
    levels = [_levels(len(s), 80) for s in sets]
    for level in {x for both in levels for x in both}:
        at = np.array([i for i, both in enumerate(levels) if level in both])
        guest = np.array([levels[i][0] != level for i in at])
        points = _points([_group_counts(sets[i], levels[i][0]) for i in at], guest, level)
        roots = link_overlapping(points, np.full(len(at), -1), guest, 80, 100, lambda x, y: similar[at[x], at[y]]).refresh()
        for i, j in zip(at, at[roots]):
            got[got == max(got[i], got[j])] = min(got[i], got[j])
    assert got.tolist() == want.tolist()


def test_near_copies_are_joined_without_comparing_all_pairs():
    base = shingles(40)
    sets = [np.concatenate([base, shingles(1)]) for _ in range(6000)]
    none, asked = np.zeros(len(sets), bool), []
    points = _points([_group_counts(s, 7) for s in sets], none, 7)
    roots = link_overlapping(points, np.full(len(sets), -1), none, 80, 100, lambda x, y: asked.append(x) or True).refresh()
    assert not roots.any()
    assert len(asked) == len(sets) - 1
