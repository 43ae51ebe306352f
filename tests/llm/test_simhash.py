"""Fingerprints and near-duplicate groups against brute force."""

import random

import xxhash

from bokslut.llm.components import connected_components
from bokslut.llm.simhash import fingerprint, links, near_duplicate_groups


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_counts_bits_of_every_shingle():
    words = [w.encode() for w in "to be or not to be or not to be is the question".split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(words) % 2**64 == expected
    assert fingerprint([]) == 0
    assert fingerprint([b"a", b"b"]) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 15, 31}
    for v in list(values)[:150]:
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << b
            values.add(v)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    assert {tuple(r) for r in links(fps, 4).collect()} == expected


def test_components_of_long_chains_and_stars(spark):
    linked = [(i, i + 1) for i in range(1, 90)] + [(200, i) for i in range(201, 260)] + [(-5, 300), (300, -5), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(linked, "a long, b long")).collect()}
    assert got == smallest_reachable({n for e in linked for n in e}, linked)


def test_rows_of_a_table(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long + " end"), (5, long), (9, None), (8, " \n"), (None, ""), (1, "alone here")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (5, 3), (9, 8), (8, 8), (None, 8), (1, 1)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
