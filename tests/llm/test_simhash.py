"""Fingerprints, trees and groups against brute force over small rows."""

import random
import re

import xxhash

from hirescope.llm import simhash as s
from hirescope.llm.components import connected_components


def plain_simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, near):
    nodes, seen, out = sorted(nodes), set(), {}
    for first in nodes:
        if first in seen:
            continue
        waiting, seen = [first], seen | {first}
        while waiting:
            x = waiting.pop()
            out[x] = first
            more = [y for y in nodes if y not in seen and near(x, y)]
            seen.update(more)
            waiting += more
    return out


TEXTS = [None, "", "  \n", "One", "one", "A b", "É é Z", "a b c", "a b c d e f g a b c", "x\x1cy z w q", "w " * 500,
         "to be or not to be that is the question " * 3]


def test_fingerprint_equals_its_definition():
    assert [s.simhash(t, 3) % 2**64 for t in TEXTS] == [plain_simhash(t) for t in TEXTS]


def test_fingerprint_of_a_text_counted_in_parts(monkeypatch):
    monkeypatch.setattr(s, "COUNTED_AT_ONCE", 7)
    assert s.simhash(" ".join(map(str, range(100))), 3) % 2**64 == plain_simhash(" ".join(map(str, range(100))))


def test_tree_search_finds_exactly_what_is_near():
    pick = random.Random(3)
    values = {pick.getrandbits(8) * 0x0101010101010101 ^ 1 << pick.randrange(64) for _ in range(400)}
    tree = s.BKTree()
    for v in values:
        tree.add(v)
        tree.add(v)
    for v in list(values)[:50]:
        assert sorted(tree.within(v, 3)) == sorted(x for x in values if (x ^ v).bit_count() <= 3)


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (900, 901),
                                                                                (901, 902), (902, 900), (900, 901)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ends = {frozenset(x) for x in links if None not in x}
    nodes = {n for x in ends if len(x) == 2 for n in x}
    assert got == plain_components(nodes, lambda a, b: frozenset((a, b)) in ends)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_link_is_lost_when_trees_are_split(spark):
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    values = {centre ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(12) ^ 1 << pick.randrange(12) for _ in range(300)}
    values |= {pick.getrandbits(64) for _ in range(100)} | {0, 1, 2**63, 2**64 - 1}
    signed = lambda v: v - 2**64 if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = s.linked_fingerprints(rows, 2, tree_size=16)
    assert all((a % 2**64 ^ b % 2**64).bit_count() <= 2 for a, b in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components(map(signed, values), lambda a, b: (a % 2**64 ^ b % 2**64).bit_count() <= 2)
    assert {v: got.get(v, v) for v in want} == want


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away " * 4
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (None, text, 3), (9, None, 4), (8, "", 5),
            (7, "another text that stands alone here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = s.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(3, text.upper(), 2), (7, rows[-1][1], 6), (8, "", 5)]
    assert s.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_documents_and_their_groups(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + [TEXTS[-1] + " indeed", TEXTS[-1]], 10)]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in s.near_duplicate_documents(spark, str(tmp_path)).collect()}
    marks = {i: plain_simhash(t) for i, t, _ in rows}
    want = plain_components(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert got == {i: (f"{marks[i]:016x}", want[i]) for i in marks}
