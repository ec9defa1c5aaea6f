import random
from itertools import combinations

from xxhash import xxh64_intdigest

from skewlens.llm import simhash
from skewlens.llm.components import connected_components
from tests.llm.samples import documents, empty, rows


def brute_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_groups_match_brute_force(spark):
    docs = documents(spark)
    source = docs.collect()
    prints = [brute_print(r.text) for r in source]
    roots = groups_of(range(len(source)), [(i, j) for i, j in combinations(range(len(source)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    ids = {}
    for i, r in enumerate(source):
        if r.doc_id is not None:
            ids[roots[i]] = min(ids.get(roots[i], r.doc_id), r.doc_id)
    expected = sorted(((r.doc_id, prints[i], ids.get(roots[i])) for i, r in enumerate(source)), key=str)
    found = rows(simhash.near_duplicates(docs))
    assert sorted(((r["doc_id"], r["simhash"] & (1 << 64) - 1, r["component_id"]) for r in found), key=str) == expected
    kept = rows(simhash.one_of_each(docs))
    assert len(kept) == len(set(roots.values())) and set(kept[0]) == set(docs.columns)


def test_links_hold_the_same_groups_however_buckets_are_cut(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(300)} | {rng.getrandbits(64) for _ in range(200)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    expected = groups_of(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4])
    table = spark.createDataFrame([(p,) for p in signed], "simhash long")
    for bucket_rows in (1_000_000, 200, 60):
        links = [(r.a, r.b) for r in simhash.linked_fingerprints(table, bucket_rows=bucket_rows).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
        assert groups_of(signed, links) == expected


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 499 - i) for i in range(50)] + [(900, 900)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, **{i: 450 for i in range(450, 501)}}


def test_no_documents(spark):
    assert simhash.near_duplicates(empty(spark)).count() == 0 and simhash.one_of_each(empty(spark)).count() == 0
