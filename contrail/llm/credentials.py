"""Secrets in texts: known forms by pattern, further ones by the formats learnt from those.

The credentials that patterns find are labelled examples. Their characters form a
prefix tree, and states of the tree whose continuations differ no more than chance
explains are merged. What remains is a small probabilistic automaton for each kind:
literal prefixes keep states of their own, and random parts become loops. Other long
tokens that mix letters and digits are then reported if one of these automata gives
them about the likelihood of its own examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: Known forms in the order in which spans with the same start are listed: pattern, its
#: group that holds the credential, and the characters which that needs at least.
KINDS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: The kind of spans that only a learnt format finds.
LEARNT = "format"
#: Distinct examples, at most, from which the format of a kind is learnt, and their longest.
EXAMPLES, EXAMPLE_CHARS = 500, 200
#: A token as likely as all but this share of the examples, or nearly so, has their format.
UNLIKELY_SHARE, NEARLY = 0.05, 0.1
#: How sure a difference between two states must be to keep them apart.
CONFIDENCE = 0.95
#: Weight of a character that was not seen in a state, and characters to allow for.
UNSEEN, ALPHABET = 0.1, 68

_PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _, _) in KINDS.items()}
#: One of these is in every text that has an assignment.
_NAMES = ("passw", "secret", "token", "api_key", "apikey")
#: Every form but an assignment needs so many characters in a row.
_LONG = re.compile(r"[!-~]{16}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_SPANS = "array<struct<kind: string, start: int, stop: int, score: double>>"


def known_spans(text: str) -> Iterator[tuple[str, int, int, str]]:
    """(kind, start, stop, credential) of what the patterns find, kind by kind.

    A match that is too short is dropped, and the search goes on after it.
    """
    long, lower = _LONG.search(text), text.lower()
    named = any(name in lower for name in _NAMES)
    for kind, (_, group, least) in KINDS.items():
        if named if kind == "assign" else long:
            for match in _PATTERNS[kind].finditer(text):
                if len(match[group]) >= least:
                    yield kind, *match.span(), match[group]


def is_mixed(token: str) -> bool:
    """Whether a token could be a credential of any format: long, with letters and digits."""
    return len(token) >= 16 and any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


@dataclass
class Format:
    """A probabilistic automaton over characters.

    states: for each state the log-likelihood of an end, of a character not seen there,
    and of each other with the state that it leads to. An unseen character leaves the
    state as it is. least: the likelihood that a token needs, by character.
    """

    states: list[tuple[float, float, dict[str, tuple[int, float]]]]
    least: float = 0.0

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood of the token's characters and its end."""
        state, total = 0, 0.0
        for char in token:
            _, unseen, seen = self.states[state]
            state, known = seen.get(char, (state, unseen))
            total += known
        return (total + self.states[state][0]) / (len(token) + 1)


def learn_format(examples: Iterable[str]) -> Format:
    """The automaton of the examples: their prefix tree with statistically alike states merged."""
    count, ends, edges = [0], [0], [{}]  # edges: character to [state, how often]
    examples = sorted(examples)
    for example in examples:
        at = 0
        for char in example:
            count[at] += 1
            if char not in edges[at]:
                edges[at][char] = [len(count), 0]
                count.append(0), ends.append(0), edges.append({})
            edges[at][char][1] += 1
            at = edges[at][char][0]
        count[at] += 1
        ends[at] += 1

    bound = sqrt(log(2 / (1 - CONFIDENCE)) / 2)

    def alike(a: int, b: int) -> bool:
        """Whether the two states, and those that the same characters lead to, go on alike (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            room = bound * (1 / sqrt(count[a]) + 1 / sqrt(count[b]))
            shares = [(ends[a], ends[b])]
            for char in edges[a].keys() | edges[b].keys():
                (to_a, n_a), (to_b, n_b) = (edges[x].get(char, (None, 0)) for x in (a, b))
                shares.append((n_a, n_b))
                if n_a and n_b:
                    pairs.append((to_a, to_b))
            if any(abs(x / count[a] - y / count[b]) > room for x, y in shares):
                return False
        return True

    def merge(a: int, b: int) -> None:
        """Add the tree below b to state a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            count[a] += count[b]
            ends[a] += ends[b]
            for char, (to, n) in edges[b].items():
                if char in edges[a]:
                    edges[a][char][1] += n
                    pairs.append((edges[a][char][0], to))
                else:
                    edges[a][char] = [to, n]

    kept = [0]
    while open_ := [(n, -to, edge) for state in kept for edge in edges[state].values() for to, n in [edge] if to not in kept]:
        _, _, edge = max(open_, key=lambda x: x[:2])
        if (same := next((state for state in kept if alike(state, edge[0])), None)) is None:
            kept.append(edge[0])
        else:
            new, edge[0] = edge[0], same
            merge(same, new)

    number, states = {state: i for i, state in enumerate(kept)}, []
    for state in kept:
        total = count[state] + UNSEEN * ALPHABET
        seen = {char: (number[to], log((n + UNSEEN) / total)) for char, (to, n) in edges[state].items()}
        states.append((log((ends[state] + UNSEEN) / total), log(UNSEEN / total), seen))
    learnt = Format(states)
    if examples:
        scores = sorted(map(learnt.likelihood, examples))
        learnt.least = scores[int(UNLIKELY_SHARE * len(scores))] - NEARLY
    return learnt


def learn_formats(docs: DataFrame) -> list[Format]:
    """A format for each kind of credential that the patterns find in the documents.

    Of the distinct credentials of a kind, the EXAMPLES with the smallest hashes are
    used, so reruns agree. Those without both letters and digits say nothing of a format.
    """
    checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        found = [
            [
                {"kind": kind, "value": value}
                for kind, _, _, value in known_spans(text.as_py() or "")
                if len(value) <= EXAMPLE_CHARS and is_mixed(value)
            ]
            for text in texts
        ]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    examples = docs.select(F.explode(labelled("text")).alias("example")).select("example.*").distinct().checkpoint()
    formats = []
    for kind in KINDS:
        first = examples.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES)
        if values := [row.value for row in first.collect()]:
            formats.append(learn_format(values))
    return formats


def spans_of(text: str, formats: list[Format]) -> list[tuple[str, int, int, float]]:
    """(kind, start, stop, score) of all credentials, in order.

    What a pattern finds scores 0. A token that only has a learnt format scores its
    log-likelihood above the least that the format asks for.
    """
    known = [(kind, start, stop, 0.0) for kind, start, stop, _ in known_spans(text)]
    learnt = []
    for match in _TOKEN.finditer(text) if formats and _LONG.search(text) else ():
        start, stop = match.span()
        if is_mixed(match[0]) and not any(a < stop and start < b for _, a, b, _ in known):
            score = max(form.likelihood(match[0]) - form.least for form in formats)
            if score >= 0:
                learnt.append((LEARNT, start, stop, score))
    rank = {kind: i for i, kind in enumerate([*KINDS, LEARNT])}
    return sorted(known + learnt, key=lambda span: (span[1], rank[span[0]]))


def find_credentials(docs: DataFrame, formats: list[Format] | None = None) -> DataFrame:
    """The documents with a column `credentials`: spans of kind, start, stop and score.

    `formats` are learnt from the documents themselves unless given. Offsets count code
    points; stop is exclusive. Spans of one kind never overlap; those of the pattern
    kinds may overlap each other. They are ordered by start, then as in KINDS. A null
    or empty text has none. A column already named credentials is replaced.
    """
    formats = learn_formats(docs) if formats is None else formats

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "stop", "score")
        kind = pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64()))))
        return pa.array([[dict(zip(names, s)) for s in spans_of(t.as_py() or "", formats)] for t in texts], pa.list_(kind))

    # Marked so that Spark evaluates it once.
    return docs.withColumn("credentials", spans.asNondeterministic()("text"))
