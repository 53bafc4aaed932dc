from __future__ import annotations

import random
import re

import pytest
import xxhash

from contrail.llm import components
from contrail.llm.components import connected_components
from contrail.llm.simhash import drop_near_duplicates, fingerprint, near_links, simhash_groups, tree_links
from tests.llm.conftest import ODD_TEXTS


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    return group


def test_groups_agree_with_brute_force(documents):
    text = " ".join(random.Random(1).choices("alpha beta gamma delta eps zeta eta theta".split(), k=400))
    texts = [*ODD_TEXTS, text, text + " end", "start " + text, text.replace("zeta eta", "zeta", 1), text.upper()]
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    rows = simhash_groups(documents(texts)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == (groups := brute_groups(prints))
    kept = drop_near_duplicates(documents(texts))
    assert kept.columns == documents(texts).columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_rows_that_repeat_a_doc_id(spark):
    one, two, three = (" ".join(random.Random(i).choices("alpha beta gamma delta eps zeta".split(), k=50)) for i in range(3))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two), (4, three), (None, "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.where("doc_id IS NOT NULL").collect())) == [(1, one), (2, two), (4, three)]
    assert kept.where("doc_id IS NULL").count() == 1


def test_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(str(i * i % 101) for i in range(5000)).encode()
    whole = fingerprint(text, 4)
    monkeypatch.setattr("contrail.llm.simhash.CHUNK", 7)
    assert fingerprint(text, 4) == whole


def test_overfull_shards_lose_no_link(spark):
    """Chains of small steps around a few centres, dealt into shards of five at most."""
    draw, prints = random.Random(5), set()
    for _ in range(4):
        at = draw.getrandbits(64)
        for _ in range(40):
            prints.add(at)
            for bit in draw.sample(range(64), draw.choice((1, 2, 4, 5))):
                at ^= 1 << bit
    prints = dict(enumerate(sorted(prints)))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 4, shard_size=5)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == brute_groups(prints)


def test_empty_table(documents):
    assert simhash_groups(documents([])).count() == 0
    assert drop_near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (70, 71), (71, 72), (72, 70), (71, 70), (3, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == {i: 3 for i in range(10, 61)} | {71: 70, 72: 70}


def test_components_where_some_nodes_have_most_links(spark, monkeypatch):
    monkeypatch.setattr(components, "SHARES", 10)
    links = [(0, i) for i in range(1, 200)] + [(500, i) for i in range(150, 400)] + [(i, i + 1) for i in range(600, 640)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in [*range(1, 400), 500]} | {i: 600 for i in range(601, 641)}


@pytest.mark.parametrize("flips", [2, 6, 20])
def test_tree_joins_what_is_near(flips):
    rng = random.Random(flips)
    prints = [rng.getrandbits(64) for _ in range(5)]
    prints += [prints[i % 5] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, flips))}) for i in range(400)]
    prints = list(dict.fromkeys(prints))

    def groups(links: list[tuple[int, int]]) -> list[int]:
        group = list(range(len(prints)))
        for a, b in links:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert groups(tree_links([(p, i) for i, p in enumerate(prints)], 4)) == groups(pairs)
