"""SimHash groups: against distances of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tessera.llm import queries, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    """Smallest reachable position of each fingerprint, over all pairs within the radius."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_bit_sliced_links_connect_like_all_pairs():
    rng = random.Random(4)
    values = {0} | {sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randint(0, 5))) for _ in range(330)}
    values = list(values)
    for radius in (1, 2, 3):
        left, right = simhash.bucket_links(np.zeros(len(values), int), np.array(values, np.uint64), radius)
        assert all((label := plain_groups(values, radius))[a] == label[b] for a, b in zip(left, right))
        assert len(left) == len(values) - len(set(label))


def test_buckets_are_kept_apart():
    left, right = simhash.bucket_links(np.array([0, 1, 1, 2, 2, 2]), np.array([0, 0, 1, 0, 255, 3], np.uint64))
    assert list(zip(left, right)) == [(2, 1), (5, 3)]
    pairs = np.repeat(np.arange(5000), 2)
    left, right = simhash.bucket_links(pairs, np.tile(np.array([7, 6], np.uint64), 5000))
    assert (left == right + 1).all() and len(left) == 5000


def test_links_between_fingerprints_near_and_far(spark):
    rng = random.Random(6)
    prints = set()
    while len(prints) < 240:  # chains of changed bits around a few centres
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    prints = sorted(prints)
    nodes = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(prints)], "id long, fingerprint long")
    found = simhash.connected_components(nodes, simhash.near_links(nodes)).collect()
    assert {r["id"]: r["cid"] for r in found} == dict(enumerate(plain_groups(prints)))


def test_query_equals_brute_force(spark, tiny_dir):
    docs = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect())
    prints = [plain_fingerprint(text) for _, text in docs]
    groups = plain_groups(prints)
    expected = {(doc, f"{p:016x}", docs[g][0]) for (doc, _), p, g in zip(docs, prints, groups)}
    assert {tuple(r) for r in queries.near_duplicate_documents(spark, tiny_dir).collect()} == expected


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (None, 1), (5, 4), (6, 6)} <= groups
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert not {2, 3, 5} & {r["doc_id"] for r in kept.collect()}
    assert simhash.near_duplicate_groups(no_docs).count() == 0
