"""Near-duplicates, shards, packing and the whole pipeline. Texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from faretrail.llm import packing, queries, sharding, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    group = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_equal_all_pairs(spark, small):
    docs = {r.doc_id: plain_fingerprint(r.text) for r in queries.documents(spark, small).collect()}
    groups = plain_groups(sorted(set(docs.values())), 2)
    first = {}
    for d, code in sorted(docs.items(), reverse=True):
        first[groups[code]] = d
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, small).collect()}
    assert got == {(d, f"{code:016x}", first[groups[code]]) for d, code in docs.items()}


@pytest.mark.parametrize("hot", [4, 10**6])
def test_links_connect_chains_in_hot_and_quiet_shards(spark, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT_SHARD", hot)
    rng = np.random.default_rng(2)
    codes = {0}
    for seed in rng.integers(0, 2**63, 12):
        code = int(seed)
        for _ in range(12):
            codes.add(code)
            code ^= 1 << int(rng.integers(0, 64)) | 1 << int(rng.integers(0, 64))
    signed = {c - (1 << 64) if c >> 63 else c: c for c in codes}
    df = spark.createDataFrame([(c,) for c in signed], "code bigint")
    roots = {r.node: r.root for r in simhash.connected(simhash.fingerprint_links(df, 2)).collect()}
    expected = plain_groups(sorted(codes), 2)
    mine = lambda c: roots.get(c, c)
    same = {(mine(a) == mine(b), expected[signed[a]] == expected[signed[b]]) for a in signed for b in signed}
    assert same == {(True, True), (False, False)}


def test_one_of_each_group_stays(spark, odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 2, 3, None, 6, 7, 8]))
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = sharding.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()


def _sources_per_shard(spark, prefix):
    rng = random.Random(5)
    rows = [(i, f"{prefix}{rng.randrange(4)}", rng.randrange(9000)) for i in range(4000)]
    table = spark.createDataFrame(rows, "id int, source string, chars int")
    shards = sharding.hilbert_shards(table, ["source", "chars"], 16)
    return sorted(r.n for r in shards.groupBy("source").agg(F.count_distinct("shard").alias("n")).collect())


def test_long_common_prefixes_do_not_mix_sources(spark):
    assert _sources_per_shard(spark, "common_crawl_") == _sources_per_shard(spark, "s")
    # Each of four sources fills 4 of the curve's 16 blocks, and a block meets at most two shards.
    assert _sources_per_shard(spark, "common_crawl_")[-1] <= 8


def test_shards_of_rows_with_clashing_and_null_columns(spark):
    rows = [(i % 7, None if i % 3 == 0 else f"v{i % 5}", i, "x", None) for i in range(100)]
    table = spark.createDataFrame(rows, "curve int, name string, Slot int, _row string, _axis0 int")
    got = sharding.hilbert_shards(table, ["name", "curve"], 3)
    assert got.columns == ["name", "_row", "_axis0", "curve", "shard", "slot"]
    places = [(r.shard, r["slot"]) for r in got.collect()]
    assert sorted(places) == [(0, i) for i in range(34)] + [(1, i) for i in range(33)] + [(2, i) for i in range(33)]
    assert sharding.hilbert_shards(table.limit(0), ["name", "curve"], 3).count() == 0


def test_shards_are_even_and_gapless(spark, small, odd_docs):
    rows = queries.shards(spark, small).collect()
    sizes = np.bincount([r["shard"] for r in rows], minlength=16)
    assert len(rows) == queries.documents(spark, small).count() and sizes.max() - sizes.min() <= 1
    for s in range(16):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sizes[s]))
    odd = sharding.hilbert_shards(odd_docs.select("doc_id", "lang", "source"), ["lang", "source", "doc_id"], 3).collect()
    assert sorted(np.bincount([r["shard"] for r in odd])) == [3, 4, 4]
    assert sharding.hilbert_shards(odd_docs.select("doc_id").limit(0), ["doc_id"], 3).count() == 0


def test_shards_narrow_the_range_of_every_dimension(spark):
    points = spark.range(4096).selectExpr("id % 64 AS x", "id div 64 AS y")
    boxes = sharding.hilbert_shards(points, ["x", "y"], 16).groupBy("shard").agg({"x": "max", "y": "max"}).collect()
    spans = sharding.hilbert_shards(points, ["x", "y"], 16).groupBy("shard").agg({"x": "min", "y": "min"}).collect()
    low = {r["shard"]: (r["min(x)"], r["min(y)"]) for r in spans}
    assert {(r["max(x)"] - low[r["shard"]][0], r["max(y)"] - low[r["shard"]][1]) for r in boxes} == {(15, 15)}


def check_packing(rows, texts, vocabulary, size):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(str(doc_id), i // size, i, len(p := ids[i : i + size]), zlib.crc32(p.tobytes())) for i in range(0, len(ids), size)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values(), default=0) <= size
    return len(sequences)


def test_packing_is_exact_and_tight(spark, small, word_vocabulary):
    rows = queries.packed_sequences(spark, small).collect()
    texts = [(r.doc_id, r.text) for r in queries.documents(spark, small).collect()]
    used = check_packing(rows, texts, word_vocabulary, 2048)
    assert used <= -(-sum(r.length for r in rows) // 2048) + 1


def test_packing_odd_documents(spark, odd_docs, word_vocabulary):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows = packing.pack(packing.token_pieces(odd_docs, word_vocabulary, 100), 100).collect()
    check_packing(rows, texts, word_vocabulary, 100)
    assert packing.pack(packing.token_pieces(odd_docs.limit(0), word_vocabulary, 100), 100).count() == 0


def test_crossover_saves_a_sequence():
    """Pieces that were cut from 30 nearly full sequences: no best fit finds 30 again, but crossover does."""
    rng = np.random.default_rng(0)
    cuts = [np.sort(rng.choice(np.arange(150, 1900), 2, replace=False)) for _ in range(30)]
    lengths = np.concatenate([np.diff([0, *c, 2028]) for c in cuts])
    before = packing.evolve(lengths, 2048, 1, [], generations=0)
    after = packing.evolve(lengths, 2048, 1, [], generations=60)
    assert np.bincount(after, lengths).max() <= 2048
    assert (before.max() + 1, after.max() + 1) == (31, 30)


def test_units_encode_like_the_whole_text(word_vocabulary):
    """Made-up texts of letters, digits, marks, control characters and other scripts in any order."""
    with open(word_vocabulary, encoding="utf-8") as f:
        encode = packing.UnitEncoder(f.read())
    rng = random.Random(1)
    letters = [chr(i) for i in range(256)] + list("abc'sdtrevmll' ÀÉß÷×<|>19½²İΣς“日é́ﬁ") * 4 + ["<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 14)))
        assert encode(text) == encode._whole(text), repr(text)


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/odd"
    docs = queries.documents(spark, folder)
    texts = {r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = simhash.stored(stage(spark, docs, folder), "tests")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    assert docs.where("text rlike 'token = .[0-9a-f]{20}'").count() == 0 < len(texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_pipeline_run_on_empty_documents(spark, data_dir, tmp_path):
    import corpus_pipeline

    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns) and packed.count() == 0


def test_pipeline_run_fills_sequences_without_gaps(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/odd"
    rows = corpus_pipeline.run(spark, folder).collect()
    known = {r.doc_id for r in queries.documents(spark, folder).select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} <= known
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= queries.SEQUENCE_LENGTH
