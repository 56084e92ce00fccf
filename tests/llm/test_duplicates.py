"""Deduplication against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from dockline.llm import hyperminhash, repeat_counts, suffix_index, window_dedup
from tests.llm.texts import sentence, table


def copies(seed, n=60):
    """Invented texts with exact copies, near copies and shared passages."""
    rng = random.Random(seed)
    passage = sentence(rng, 45)
    base = [sentence(rng, rng.choice([3, 12, 80, 200])) for _ in range(n)]
    out = list(base)
    for text in base[: n // 2]:
        words = text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, base[0], base[3], *(f"{sentence(rng, 20)} {passage}\n{sentence(rng, 9)}" for _ in range(5)), None, ""]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark):
    texts = copies(1)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in hyperminhash.near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert sum(g != i for i, g in enumerate(group)) > 5


def test_near_copies_joined_across_blocks(spark, monkeypatch):
    """A chain of edits ends in one group although most of its pairs are not similar."""
    monkeypatch.setattr(hyperminhash, "BLOCK_MEMBERS", 4)
    words = sentence(random.Random(2), 150).split()
    texts = []
    for i in range(25):
        words[i * 6] = "edited"
        texts.append(" ".join(words))
    groups = hyperminhash.near_duplicate_groups(table(spark, texts))
    assert {r.component_id for r in groups.collect()} == {0}


def covered_by_repeats(units, size):
    """Brute force: per document, which units lie in a window that starts elsewhere too."""
    count = Counter(tuple(d[i:i + size]) for d in units for i in range(len(d) - size + 1))
    out = []
    for d in units:
        gone = set()
        for i in range(len(d) - size + 1):
            if count[tuple(d[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append(gone)
    return out


def test_repeated_windows_equal_brute_force(spark):
    texts = copies(3)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    found = {r.doc_id: r for r in window_dedup.remove_repeated_windows(table(spark, texts), piece_bytes=5000).collect()}
    for i, gone in enumerate(covered_by_repeats(words, 35)):
        assert found[i].n_removed == len(gone) == sum(s.end - s.start for s in found[i].removed)
        assert found[i].kept_text == " ".join(w for n, w in enumerate(words[i]) if n not in gone)
    assert any(r.n_removed for r in found.values())


def test_repeated_strings_equal_brute_force(spark):
    texts = [*copies(5, 20), "é" * 150, "abc" * 100, "q" * 199, "b" * 200, "b" * 200]
    data = [(t or "").encode() for t in texts]
    found = {r.doc_id: r for r in suffix_index.remove_repeated_strings(table(spark, texts), piece_bytes=5000).collect()}
    for i, gone in enumerate(covered_by_repeats(data, 200)):
        kept = bytes(b for n, b in enumerate(data[i]) if n not in gone)
        assert (found[i].n_removed, hashlib.sha256(found[i].kept).digest()) == (len(gone), hashlib.sha256(kept).digest())


def test_levels_stay_logarithmic(spark):
    family = suffix_index.SuffixIndex()
    for batch in range(5):
        family.add(spark.createDataFrame([(batch, 1), (7, 1)], "key long, n long"))
    assert sorted(family.levels) == [0, 2]
    assert [r.key for r in family.repeated().collect()] == [7]


def test_windows_that_share_one_hash_stay(spark):
    hashes, seconds = np.array([8, 8, 20, 20], np.uint64), np.array([64, 96, 128, 128], np.uint64)

    def answers(values):
        return repeat_counts.find_repeats(spark.createDataFrame(pa.Table.from_batches([repeat_counts.pack(values, 0, 1)]))).toArrow()

    second = answers(seconds)
    second = second.set_column(second.column_names.index("bucket"), "bucket", pa.array([-1] * len(second), pa.int64()))
    answer = pa.concat_tables([answers(hashes), second.cast(answers(hashes).schema)])
    assert window_dedup._repeated(hashes, seconds, answer, 1).tolist() == [False, False, True, True]


def test_packed_hashes_travel_smaller_than_they_are():
    hashes = np.random.default_rng(5).integers(0, 2**64, 1_000_000, dtype=np.uint64)
    packed = repeat_counts.pack(hashes, 0, 2).column("hashes")
    assert sum(len(pa.Codec("lz4_raw").compress(x.as_buffer())) for x in packed) < 0.8 * hashes.nbytes


def test_hashes_are_packed_in_little_memory():
    hashes = np.random.default_rng(5).integers(0, 2**64, 4_000_000, dtype=np.uint64)
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        packed = repeat_counts.pack(hashes, 0, 32)
        peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert packed.num_rows == 32 and peak < 2 * hashes.nbytes


def test_repeats_are_looked_up_in_little_memory():
    hashes = np.random.default_rng(5).integers(0, 2**64, 4_000_000, dtype=np.uint64)
    answer = pa.table({"piece": [0], "bucket": [0], "again": [np.full(len(hashes) // 8, 255, np.uint8).tobytes()]})
    tracemalloc.start()
    try:
        assert repeat_counts.unpack(hashes, answer, 1).all()
        assert tracemalloc.get_traced_memory()[1] < 5 * hashes.nbytes
    finally:
        tracemalloc.stop()
