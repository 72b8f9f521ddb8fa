"""Vector codes against a plain search through all entries, over vectors made up for these tests."""

from math import floor, inf, nan

import numpy as np

from reelflow.llm import vector_codes as V

TABLE = "vec_id long, label int, embedding array<float>, code string"


def plain_codes(rows, parts, entries, rounds):
    usable = [(i, label, [floor(1024 * x) for x in v]) for i, label, v, _ in rows if v and all(x is not None and abs(x) < inf for x in v)]
    width = len(usable[0][2]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for i, _, v in sorted(usable, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries] if i is not None))]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, own: min((far(own, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(p, own)[1] for p, own in enumerate(cut(v))] for _, _, v in usable]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut(v)[p] for (_, _, v), codes in zip(usable, found) if codes[p] == k]
                books[p][k] = [sum(x) // len(own) for x in zip(*own)] if own else books[p][k]
    result = []
    for i, label, v in usable:
        best = [nearest(p, own) for p, own in enumerate(cut(v))]
        result.append((i, label, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)))
    return result, books


def test_codes_equal_those_of_a_full_search(spark):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(300, 8)), 1).astype(np.float32).tolist()  # rounded, so that distances tie
    rows = [(i, i % 4 or None, v, "the user's") for i, v in enumerate(vectors)]
    rows += [rows[7], (7, 1, vectors[9], None), (None, None, vectors[3], None), (400, 1, None, None), (401, 1, [], None),
             (402, 1, [*vectors[0][:7], None], None), (403, 1, [*vectors[0][:7], nan], None), (404, 1, [*vectors[0][:7], inf], None)]
    table = spark.createDataFrame(rows, TABLE)
    codes, books = V.compress(table, parts=2, entries=40, rounds=3)
    want, want_books = plain_codes(rows, 2, 40, 3)
    assert books.tolist() == want_books
    assert sorted(map(str, map(tuple, codes.collect()))) == sorted(map(str, want))
    for r in V.with_label_error(codes).collect():
        assert r.label_error == sum(e for _, label, _, e in want if label == r.label)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, 1, None, None)], [(None, 1, [1.0] * 4, None)]):
        codes, books = V.compress(spark.createDataFrame(rows, TABLE))
        assert V.with_label_error(codes).count() == 0 and not books.size
    few, _ = V.compress(spark.createDataFrame([(1, 1, [0.5] * 4, None), (2, 1, [1e30] * 4, None), (3, 1, [1.0] * 8, None)], TABLE))
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_search_finds_the_first_of_equal_entries():
    entries = np.array([[0, 0], [4, 0], [0, 4], [4, 0], [9, 9]] * 9, np.int64)
    points = np.array([(x, y) for x in range(-2, 12) for y in range(-2, 12)], np.int64)
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    found, distance = V.OrchardSearch(entries).nearest(points)
    assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
