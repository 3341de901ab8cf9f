"""Groups of similar shingle sets against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from faretrail.llm import jaccard_join


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _all_pairs(texts, percent=90):
    """(number of shingles, smallest position reached) of each text."""
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and group[i] != group[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(a), g) for a, g in zip(sets, group)]


@pytest.fixture(scope="module")
def texts():
    """Texts of all lengths with copies edited once or more, and one large group of near copies."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]

    def edited(words, n):
        words = list(words)
        for _ in range(n):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=1)
        return words

    out = []
    for length in [*range(1, 40), 90, 200, 400]:
        words = rng.choices(vocabulary, k=length)
        out += [edited(words, n) for n in (0, 0, 1, 1, 2, 1 + length // 50)]
    words = rng.choices(vocabulary, k=150)
    out += [edited(words, rng.randrange(7)) for _ in range(150)]
    return [" ".join(w) for w in out] + [None, "", " \n ", "A b", "a\tB"]


@pytest.mark.parametrize("block_shingles", [1_000_000, 3000])
def test_groups_match_all_pairs(spark, texts, block_shingles):
    """The smaller blocks split the large group, so that sets have to visit other blocks."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = jaccard_join.similar_groups(docs, block_shingles=block_shingles).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == _all_pairs(texts)


def test_similar_sets_share_a_signature():
    """Also where the only equal part is empty: short sets that differ as much as they may."""
    rng = np.random.default_rng(0)
    for n in (9, 10, 18, 19, 20, 37, 38, 200, 1000):
        allowed = [(k, m) for k in range(n // 9 + 1) for m in range(n // 9 + 1) if 100 * (n - k) >= 90 * (n + m)]
        for _ in range(400):
            k, m = allowed[rng.integers(len(allowed))]
            a = rng.integers(0, 2**64, n, np.uint64)
            b = np.concatenate([a[k:], rng.integers(0, 2**64, m, np.uint64)])
            assert np.intersect1d(jaccard_join.part_signatures(a, 90), jaccard_join.part_signatures(b, 90)).size


def test_odd_documents(spark, odd_docs):
    got = jaccard_join.similar_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in got}
    copied = len(_shingles(odd_docs.where("row = 0").first().text))
    assert groups[1, copied] == groups[2, copied] == 1
    assert groups[2, 5] == 2 and groups[3, 0] == 3 and groups[4, 0] == 4 and groups[5, 0] == 5
    assert groups[6, 59_998] == 6 and groups[7, 1] == 7


def test_no_documents(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
