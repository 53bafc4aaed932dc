"""Each operator over a folder of tables agrees, column by column, with a plain version of what it returns."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import corpus
from tests.llm.test_contamination import brute_force as benchmark_words
from tests.llm.test_simhash import brute_fingerprint, brute_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture()
def texts(spark, folder) -> dict[int, str | None]:
    return dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


def by_id(rows, *columns) -> dict[int, tuple]:
    return {row[0]: tuple(row[c] for c in columns) for row in rows.collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(text: str | None) -> int:
    return zlib.crc32((text or "").encode())


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def span_columns(text: str, kinds: dict) -> tuple:
    """A count for each kind, and the checksum of all spans."""
    spans = []
    for rank, (kind, (pattern, fits)) in enumerate(kinds.items()):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if fits(m)]
    found = Counter(rank for _, rank, _ in spans)
    return *(found[rank] for rank in range(len(kinds))), sha256(",".join(span for *_, span in sorted(spans)))


def test_contaminated_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").where("length(text) < 3000").collect())
    found = by_id(corpus.contaminated_documents(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    # Only items with a word pair of the text can occur in it.
    pairs = {item: set(zip(w := item[1].lower().split(), w[1:])) for item in items if item[1]}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        near = [item for item, known in pairs.items() if known & set(zip(words, words[1:])) or len(item[1].split()) < 2]
        n_words, n_hit, names, contaminated = benchmark_words(text, near, 13)
        assert found[doc_id] == (n_words, n_hit, len(names), sha256(",".join(names)), contaminated)


def test_near_duplicate_groups(spark, folder, texts):
    prints = {doc_id: brute_fingerprint(text) for doc_id, text in texts.items()}
    groups = brute_groups(prints)
    expected = {doc_id: (f"{prints[doc_id]:016x}", groups[doc_id]) for doc_id in texts}
    assert by_id(corpus.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == expected


def test_sharded_documents(spark, folder, texts):
    rows = corpus.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, crc32(t)) for i, t in texts.items()
    }
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    shards = [[r for r in rows if r.shard == i] for i in range(8)]
    assert sum(map(len, shards)) == len(texts)
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards)


def test_encoded_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert by_id(corpus.encoded_documents(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_personal_data(spark, folder, texts):
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = by_id(corpus.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert found == {i: span_columns(t or "", kinds) for i, t in texts.items()}


def test_secrets(spark, folder, texts):
    name = r"(?ai:password|passwd|secret|token|api_?key)"
    kinds = {
        "assign": (rf"""{name}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    found = by_id(corpus.secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    assert found == {i: span_columns(t or "", kinds) for i, t in texts.items()}


def test_mixed_documents(spark, folder, texts):
    sources = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect())
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    by_source = Counter()
    for doc_id, source in sources.items():
        by_source[source] += sizes[doc_id]
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    # The level to which each source is filled, by its weight.
    weights, total = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values())
    low, high = 0.0, total
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(level * weights[s], 2 * by_source[s]) for s in names)
        low, high = (level, high) if full < total else (low, level)
    rows = corpus.mixed_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.source_size) for r in rows} == {i: (sizes[i], by_source[sources[i]]) for i in texts}
    taken = Counter()
    for row in rows:
        assert math.isclose(row.target, min(low * weights[sources[row.doc_id]], 2 * by_source[sources[row.doc_id]]), rel_tol=1e-6)
        assert row.taken <= 2 * row["size"]
        taken[sources[row.doc_id]] += row.taken
    for source, target in {sources[row.doc_id]: row.target for row in rows}.items():
        assert abs(taken[source] - target) <= max(sizes[i] for i in texts if sources[i] == source)


def test_quality_verdicts(spark, folder, texts):
    expected = {}
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        symbols, doubled = len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected[doc_id] = len(words), sum(map(len, words)), symbols, doubled, len(repeated), failed
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    verdicts = corpus.quality_verdicts(spark, folder)
    assert by_id(verdicts, *columns) == expected
    assert verdicts.where("base_failed AND kept").count() == 0


def test_judged_urls(spark, folder):
    rules = {("org", "/"): True, ("example.org", "/es/"): False, ("example.org", "/en/1"): False, ("com", "/fr/"): True}
    rules[("com", "/de/")] = False
    urls = dict(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect())
    for row in corpus.judged_urls(spark, folder).collect():
        host, path = "", ""
        if match := re.search(r"(?s)://([^/?#]*)([^?#]*)", urls[row.page_id] or ""):
            host, path = re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len("".join(r)), default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule and "".join(rule))
        assert row.verdict in ("allow", "block") and (rule is None or (row.verdict == "allow") == rules[rule])
