"""Spelling variants: words one letter apart, and the common form that each one stands for.

Two words of which the shorter has l letters and that differ by one inserted, deleted
or replaced letter agree on the first half of l letters or on as many at the end as
complete it. So words are grouped by either half, and only what a group does not share
is compared. Groups that are still too large are divided by the halves of what is left,
in the same way. Within a group, the sorted list is scanned for each word: edit
distances are computed letter by letter and kept for the letters that the next word
has in common, and all words that begin with letters already two edits away are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: ASCII letters and the letters of Latin-1, with the two signs among them.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words compared in one group; fuller groups are divided.
GROUP_WORDS = 5000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = chr(0x10FFFF)


def word_runs(docs: DataFrame, min_chars: int = 6) -> DataFrame:
    """(doc_id, word): every longest run of letters of at least `min_chars`, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_chars},}}+"), F.lit(0))
    lower = F.translate("word", _CAPITALS, _CAPITALS.lower())
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def spelling_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each distinct word that occurs often enough.

    `words` has a row for each occurrence. n counts them; words of fewer than min_chars
    letters or min_count occurrences are left out, and so are nulls. n_near is the
    number of words one edit away. form is the most common of these, the smallest in
    code-point order among equals, if it occurs at least `ratio` times as often as the
    word, and form_n its count; else both are null. root is where the forms lead: from
    the word to its form, to the form's form and so on. A word without a form is its
    own root. Other columns are ignored.
    """
    checkpoint_dir(words.sparkSession)
    known = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = known.where(F.col("n") >= min_count).checkpoint()
    near = near_words(known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    formed = known.join(near, "word", "left").withColumn("enough", -F.col("best.n") >= ratio * F.col("n"))
    formed = formed.select(
        "word",
        F.when(F.col("enough"), F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("enough"), -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    # Each form is `ratio` times as common as the word, so chains are short.
    roots, moved = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = roots.join(above, "root", "left").checkpoint()
        roots = further.select("word", F.coalesce("above", "root").alias("root"))
        moved = not further.where("above IS NOT NULL").isEmpty()
    found = formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def near_words(known: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, other, other_n): every word with every other that is one edit away.

    `known` holds distinct words with their counts n.
    """
    size = F.char_length("word")
    # As the shorter word of a pair, or as the longer one.
    rows = known.select("word", "n", F.col("word").alias("rest"), F.explode(F.array(size, size - 1)).alias("open"))
    rows, ready = _by_halves(rows.withColumn("shared", F.array(F.col("open").cast("string")))), []
    while True:
        # Only so many words fit a group that leaves one or two letters open.
        full = rows.where("open > 1").groupBy("shared").count().where(F.col("count") > group_words)
        full = full.select("shared").checkpoint()
        if full.isEmpty():
            break
        ready.append(rows.join(full, "shared", "left_anti"))
        rows = _by_halves(rows.join(full, "shared", "left_semi")).checkpoint()
    for part in ready:
        rows = rows.unionByName(part)
    groups = rows.groupBy("shared").agg(F.collect_list(F.struct("rest", "word", "n")).alias("members"))
    pairs = groups.where(F.size("members") > 1).select(F.inline(_near_members("members")))
    # Both halves of a pair may agree.
    return pairs.distinct()


def _by_halves(rows: DataFrame) -> DataFrame:
    """Each row twice: grouped by the first half of its open letters, and by the second."""
    half = F.floor(F.col("open") / 2).cast("int")
    back, size = F.col("open") - half, F.char_length("rest")

    def dealt(kind: str, part, rest, left):
        shared = F.concat("shared", F.array(F.concat(F.lit(kind), part)))
        return F.struct(shared.alias("shared"), rest.alias("rest"), left.cast("int").alias("open"))

    front = dealt("<", F.substr("rest", F.lit(1), half), F.substr("rest", half + 1), back)
    end = dealt(">", F.substr("rest", size - back + 1), F.substr("rest", F.lit(1), size - back), half)
    return rows.select("word", "n", F.inline(F.array(front, end)))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of places in a sorted list of distinct strings that are one edit apart."""
    common = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for at, word in enumerate(words):
        # rows[d]: edits from the first d letters of the other word to d - 1, d and d + 1 letters of this one.
        padded, rows, other = word + "\0\0\0", [(2, 0, 1)], at + 1
        while other < len(words):
            letters = words[other]
            del rows[common[other] + 1 :]
            for d in range(len(rows), len(letters) + 1):
                letter, (a, b, c) = letters[d - 1], rows[-1]
                x = min(b + 1, a + (letter != padded[d - 2]))
                y = min(c + 1, b + (letter != padded[d - 1]), x + 1)
                z = min(c + (letter != padded[d]), y + 1)
                if x > 1 and y > 1 and z > 1 or d > len(word) + 1:
                    other = bisect_left(words, letters[:d] + _LAST, other + 1)
                    break
                rows.append((x, y, z))
            else:
                end = len(word) - len(letters) + 1
                if 0 <= end <= 2 and rows[len(letters)][end] == 1:
                    yield at, other
                other += 1


def _near_members(members: str):
    @F.arrow_udf("array<struct<word: string, other: string, other_n: long>>")
    def near(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            rests, words, counts = (group.values.field(k).to_pylist() for k in ("rest", "word", "n"))
            order = sorted(range(len(rests)), key=rests.__getitem__)
            both = [(order[x], order[y]) for a, b in one_edit_apart([rests[i] for i in order]) for x, y in ((a, b), (b, a))]
            found.append([{"word": words[a], "other": words[b], "other_n": counts[b]} for a, b in both])
        kind = pa.struct([("word", pa.string()), ("other", pa.string()), ("other_n", pa.int64())])
        return pa.array(found, pa.list_(kind))

    return near(members)
