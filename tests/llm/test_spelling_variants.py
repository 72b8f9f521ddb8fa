"""Spelling variants against plain Python, over words made up for these tests."""

import random
import re
from collections import Counter
from zlib import crc32

from reelflow.llm import spelling_variants as S

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(words):
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_groups_equal_plain_python(spark):
    draw = random.Random(8)
    words = set()
    for length in (5, 5, 6, 7, 9, 13, 39, 40, 41, 42, 300):
        word = "".join(draw.choices("abé", k=length))
        for _ in range(12):
            at = draw.randrange(len(word) + 1)
            word = draw.choice((word[:at] + draw.choice("abéz") + word[at + 1:], word[:at] + draw.choice("abéz") + word[at:], word[:at] + word[at + 1:]))
            words.add(word)
    words = {w: draw.choice((3, 3, 6, 12, 30, 100)) for w in words if len(w) >= 5} | {"aaaaa": 5, "aaaaaa": 10, "aaaaaaa": 20, "lonely": 3}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in S.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == grouped(words)


def test_words_of_texts(spark):
    # made-up texts, with letters that only look like Latin ones
    texts = ["Straße straße STRASSE ÉCOLE école", "naïve-naïve naïve×naïve word word", None, "", "東京 ſtreet ſtreet ſtreet letters1letters", "x" * 50_000] * 60
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts)]
    want = Counter()
    for i, t, _ in rows:
        for run in RUN.findall(t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    assert {r.word: r.n for r in S.count_words(docs).collect()} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert S.group_spelling_variants(docs.limit(0)).count() == 0
