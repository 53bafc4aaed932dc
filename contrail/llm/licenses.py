"""Licence notices in texts, by MinHash over overlapping windows.

A text is cut into windows that overlap by half. Windows and notices are compared
by their MinHash values, one to a band: a band agrees with the probability of their
Jaccard similarity, and there are so many bands that a window which holds a notice
almost surely agrees on one. Notices retrieved so are then looked for shingle by
shingle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.contamination import words_of
from contrail.llm.notices import NOTICES

SHINGLE_WORDS = 5
#: Share of a notice's shingles that must be there.
CONTAINMENT = 0.8
#: Chance to retrieve a notice of which just that share is there.
CERTAINTY = 0.99999
#: Words hashed at a time.
LOT_WORDS = 1_000_000

_MATCHES = "array<struct<license: string, start: long, stop: long, containment: double>>"


class NoticeIndex:
    """MinHash values of the notices, and the windows to compare them with."""

    def __init__(self, notices=NOTICES, containment: float = CONTAINMENT, certainty: float = CERTAINTY):
        self.containment = containment
        self.notices = []
        self.places: list[dict[tuple, int]] = []
        self.lengths: list[int] = []
        for name, text in notices:
            words = words_of(text.encode())
            if len(words) < SHINGLE_WORDS:
                raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text!r}")
            shingles = list(zip(*(words[i:] for i in range(SHINGLE_WORDS))))
            self.notices.append((name, set(shingles)))
            self.lengths.append(len(shingles))
            # Shingles that a notice repeats do not tell where it begins.
            times = Counter(shingles)
            self.places.append({s: i for i, s in enumerate(shingles) if times[s] == 1} or {shingles[0]: 0})
        # Half a window holds 1, 2, 4, ... shingles: at least a notice's, less than twice as many.
        self.halves = [1 << (len(shingles) - 1).bit_length() for _, shingles in self.notices]
        least = min(
            containment * len(s) / (2 * half + (1 - containment) * len(s)) for (_, s), half in zip(self.notices, self.halves)
        )
        bands = math.ceil(math.log(1 - certainty) / math.log(1 - least))
        random = np.random.default_rng(42)
        self.bands = [(a | np.uint64(1), b) for a, b in random.integers(0, 1 << 64, (bands, 2), np.uint64)]
        self.known: dict[bytes, int] = {}
        hashes = [self.hashes([w for s in sorted(shingles) for w in s])[::SHINGLE_WORDS] for _, shingles in self.notices]
        self.values = [[int((h * a + b).min()) for h in hashes] for a, b in self.bands]
        self.sorted = np.unique(np.concatenate(hashes))

    def hashes(self, words: list[bytes]) -> np.ndarray:
        """A hash of the shingle that begins at each word."""
        if len(self.known) > 1_000_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        each = np.array([self.known[w] for w in words], np.uint64)
        n, out = len(words) - SHINGLE_WORDS + 1, np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS if n > 0 else 0):
            out = out * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
        return out

    def retrieve(self, words: list[bytes]) -> set[tuple[int, int, int]]:
        """(notice, first word, end) of the windows that agree with a notice on a band."""
        shingles, found = self.hashes(words), set()
        if not len(shingles):
            return found
        # A band can only agree where a shingle of some notice is. So only the stretches around these are compared.
        at = np.searchsorted(self.sorted, shingles).clip(max=len(self.sorted) - 1)
        stretch = max(self.halves)
        here = np.unique(np.flatnonzero(self.sorted[at] == shingles) // stretch)
        here = np.unique(np.concatenate([here - 1, here, here + 1]).clip(0, (len(shingles) - 1) // stretch))
        if not len(here):
            return found
        shingles = np.concatenate([shingles[i * stretch : (i + 1) * stretch] for i in here])
        for (a, b), values in zip(self.bands, self.values):
            mixed = shingles * a + b
            windows, least, size = {}, mixed, 1
            for half in sorted(set(self.halves)):
                least = np.minimum.reduceat(least, np.arange(0, len(least), half // size))
                windows[half], size = np.minimum(least, np.append(least[1:], least[-1])), half
            for notice, (half, value) in enumerate(zip(self.halves, values)):
                for at in np.flatnonzero(windows[half] == np.uint64(value)):
                    first = int(here[at * half // stretch]) * stretch + int(at) * half % stretch
                    found.add((notice, first, first + 2 * half + SHINGLE_WORDS - 1))
        return found

    def verify(self, words: list[bytes], notice: int) -> list[tuple[int, int, int]]:
        """(shingles found, start, stop) of each copy of the notice among the words of which enough is there."""
        shingles, places = self.notices[notice][1], self.places[notice]
        hits = [(i, s) for i, s in enumerate(zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if s in shingles]
        copies: list[list[tuple[int, int]]] = []
        seen: set[int] = set()
        for i, place in ((i, places[s]) for i, s in hits if s in places):
            # Another copy begins where a shingle comes again, where the notice would begin much later,
            # and where the order goes back after a few shingles, which some other sentence shares.
            few = copies and len(seen) <= (1 - self.containment) * len(shingles)
            if not copies or place in seen or i - place - begin > self.containment * len(shingles) or few and place < copies[-1][-1][1]:
                copies.append([])
                seen = set()
            copies[-1].append((i, place))
            seen.add(place)
            begin = i - place
        found, positions = [], [i for i, _ in hits]
        for copy in copies:
            (first, before), (last, place) = copy[0], copy[-1]
            part = hits[bisect_left(positions, first - before) : bisect_left(positions, max(last + 1, last - place + self.lengths[notice]))]
            if (count := len({s for _, s in part})) >= self.containment * len(shingles):
                found.append((count, part[0][0], part[-1][0] + SHINGLE_WORDS))
        return found

    def scan(self, texts: list[list[bytes]]) -> list[list[dict]]:
        """The notices in each of several texts. Of those that overlap, the one with the most shingles there counts."""
        starts = np.cumsum([0, *map(len, texts)])
        stretches: dict[tuple[int, int], list[list[int]]] = {}
        for notice, low, high in sorted(self.retrieve([word for text in texts for word in text])):
            # A window may reach over several texts, which were put in a row, and hold just a part of a notice.
            low, high = low - self.halves[notice], high + self.halves[notice]
            for i in range(max(np.searchsorted(starts, low, "right") - 1, 0), np.searchsorted(starts, high)):
                if i < len(texts):
                    parts = stretches.setdefault((i, notice), [])
                    first, end = max(low - int(starts[i]), 0), high - int(starts[i])
                    if parts and first <= parts[-1][1]:
                        parts[-1][1] = end
                    else:
                        parts.append([first, end])
        found: list[list[tuple]] = [[] for _ in texts]
        for (i, notice), parts in stretches.items():
            name, shingles = self.notices[notice]
            for first, end in parts:
                for count, start, stop in self.verify(texts[i][first:end], notice):
                    found[i].append((-count, -count / len(shingles), first + start, first + stop, name))
        return [_apart(each) for each in found]


def _apart(found: list[tuple]) -> list[dict]:
    """The best of the matches that overlap, in the order of the text."""
    kept: list[tuple[int, int, str, float]] = []
    for _, share, start, stop, name in sorted(found):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or stop <= kept[at][0]):
            kept.insert(at, (start, stop, name, -share))
    return [{"license": name, "start": start, "stop": stop, "containment": share} for start, stop, name, share in kept]


def find_licenses(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """The documents with a column `licenses`: license, start, stop (in words) and containment.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, in lower
    case. Matches never overlap: of similar notices, such as those of two versions of a
    licence, the one of which most is there counts. A null or short text has none. A column already named licenses is replaced.
    """
    index: list[NoticeIndex] = []
    span = pa.struct([("license", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("containment", pa.float64())])

    @F.arrow_udf(_MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(NoticeIndex(notices))
        found, lot, size = [], [], 0
        for text in texts:
            lot.append(words_of(text.as_py()))
            size += len(lot[-1])
            if size > LOT_WORDS:
                found += index[0].scan(lot)
                lot, size = [], 0
        return pa.array(found + index[0].scan(lot), pa.list_(span))

    # Marked so that Spark evaluates it once.
    return docs.withColumn("licenses", scan.asNondeterministic()(F.col("text").cast("binary")))
