from __future__ import annotations

import random
from collections import Counter

import pytest

from contrail.llm.spelling import near_words, one_edit_apart, spelling_variants, word_runs


def one_edit(a: str, b: str) -> bool:
    """Whether some one letter taken out, put in or replaced makes b of a."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n: int, letters: str, longest: int) -> list[str]:
    rng = random.Random(n)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("n, letters, longest", [(300, "ab", 9), (300, "abcé", 6), (200, "ab\U0001f600", 5), (1, "a", 3), (0, "a", 1)])
def test_scan_finds_every_pair(n, letters, longest):
    words = made_up_words(n, letters, longest)
    expected = [(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])]
    assert sorted(one_edit_apart(words)) == sorted(expected)


@pytest.mark.parametrize("group_words", [3, 5000])
def test_groups_lose_no_pair(spark, group_words):
    words = made_up_words(400, "abc", 8)
    known = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [tuple(row) for row in near_words(known, group_words).collect()]
    expected = [(a, b, len(b)) for a in words for b in words if a != b and one_edit(a, b)]
    assert sorted(found) == sorted(expected)


def variants(words: list[str], ratio: int) -> list[tuple]:
    """The result, word by word."""
    n = {w: k for w, k in Counter(words).items() if len(w) >= 6 and k >= 5}
    near = {w: [o for o in n if o != w and one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: o for w, o in best.items() if n[o] >= ratio * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_forms_and_roots(spark):
    # Made-up spellings: a chain of ever rarer variants, a tie, and words too rare or too short.
    counts = {"letters": 700, "leters": 140, "leter": 90, "leterss": 28, "letersss": 5, "colour": 30, "colours": 30}
    counts |= {"coloury": 6, "lonely": 5, "lonelz": 4, "naïveté": 5, "naïvetés": 25, "short": 50}
    words = [w for w, n in counts.items() for _ in range(n)]
    rows = [(w, "x", 0) for w in words] + [(None, None, None)] * 9
    table = spark.createDataFrame(rows, "word string, n string, root int")
    found = sorted(tuple(row) for row in spelling_variants(table).collect())
    assert found == variants(words, 5)
    assert ("letersss", "leterss", "letters", 5, 1, 28) in found
    assert spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark, documents):
    texts = [None, "", "Straße-ÉTUDES abcdefGHIJ1 short ünterwegs…", "x" * 100_000, "a1b2 abcdef\nABCDEF"]
    found = [tuple(row) for row in word_runs(documents(texts)).collect()]
    expected = [(2, w) for w in ("straße", "Études", "abcdefghij", "ünterwegs")]
    assert found == [*expected, (3, "x" * 100_000), (4, "abcdef"), (4, "abcdef")]
