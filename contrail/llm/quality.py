"""Quality rules for documents, as a short-circuit cascade.

A document is rejected if any rule rejects it, so the order of the rules never
changes the outcome, only the work. The cascade measures on a sample how long each
rule takes and how many documents it rejects, and runs the rules with the most
rejections for their time first. A rejected document skips the rest.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents, at most, on which costs and rejections are measured.
SAMPLE_ROWS = 300
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = re.compile(rb"[A-Z]{2,}")


class TextMeasures:
    """Measures of one text, each computed when first asked for. Words are split at ASCII white space."""

    def __init__(self, raw: bytes | None):
        self.raw = raw or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that are equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that occur more than once in the text."""
        windows = list(zip(*(self.words[i:] for i in range(REPEAT_WINDOW))))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, upto = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                covered += at + REPEAT_WINDOW - max(at, upto)
                upto = at + REPEAT_WINDOW
        return covered

    @cached_property
    def n_shouted(self) -> int:
        """Letters in runs of two or more capitals."""
        return sum(map(len, _CAPITALS.findall(self.raw)))


#: Each rule says which texts to reject.
RULES = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * len(m.lines),
    "shouting": lambda m: 100 * m.n_shouted > 50 * m.word_chars,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_order(texts: list[bytes | None], rules: dict = RULES) -> list[str]:
    """The rules by rejections per second on the given texts, most first."""
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sum(rejects(TextMeasures(text)) for text in texts)
        worth[name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda name: -worth[name])


def apply_quality_rules(docs: DataFrame, measures: tuple[str, ...] = (), rules: dict = RULES) -> DataFrame:
    """The documents with a column `quality`: kept, and each of `measures`.

    `measures` names properties of TextMeasures to report for every document,
    rejected or not. A null text has no words. `rules` maps names to functions
    from TextMeasures to whether to reject. A column already named quality is
    replaced.
    """
    sample = docs.select(F.col("text").cast("binary")).sample(0.05, seed=42).limit(SAMPLE_ROWS)
    order = rule_order([row[0] for row in sample.collect()], rules)
    names = ["kept", *measures]
    kind = pa.struct([("kept", pa.bool_()), *((name, pa.int64()) for name in measures)])

    @F.arrow_udf("struct<kept: boolean" + "".join(f", {name}: long" for name in measures) + ">")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            measured = TextMeasures(text.as_py())
            kept = not any(rules[name](measured) for name in order)
            rows.append(dict(zip(names, (kept, *(getattr(measured, name) for name in measures)))))
        return pa.array(rows, kind)

    # Marked so that Spark evaluates it once.
    return docs.withColumn("quality", judge.asNondeterministic()(F.col("text").cast("binary")))
