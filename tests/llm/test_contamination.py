from __future__ import annotations

import re

from contrail.llm.contamination import find_benchmark_text, is_contaminated, n_hit
from tests.llm.conftest import ODD_TEXTS

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, names = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        size = min(window, len(passage))
        for at in range(len(passage) - size + 1) if size else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == passage[at : at + size]:
                    hit |= set(range(i, i + size))
                    names.add(item)
    contaminated = 0 < len(hit) and 20 * len(hit) >= len(words)
    return len(words), len(hit), sorted(str(n) for n in names if n is not None), contaminated


def test_agrees_with_brute_force(spark, documents):
    long = " ".join(f"w{i % 17}x{i % 5}" for i in range(60))
    texts = [t for t in ODD_TEXTS if len(t or "") < 10_000]
    texts += [f"before {long} after", long.upper().replace(" ", ", "), " ".join(long.split()[3:15]), long[:40] + long + long]
    items = [(1, long), (10, "ONE"), (2, "four w0x0"), (2, "k l m"), (3, None), (4, "..."), (None, "same line"), (5, "北京 is 北京")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window, pass_bytes in ((13, 1 << 20), (2, 1 << 20), (5, 10)):
        found = find_benchmark_text(documents(texts), benchmark, window, pass_bytes)
        rows = found.select("doc_id", "benchmark_text.n_words", n_hit(), "benchmark_text.items", is_contaminated()).collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == {i: brute_force(t, items, window) for i, t in enumerate(texts)}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert documents([]).sparkSession is spark
    assert find_benchmark_text(documents([]), benchmark).count() == 0
    assert find_benchmark_text(documents(), benchmark).where(is_contaminated()).count() == 0
