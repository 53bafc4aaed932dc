"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything here is a Spark expression over the text column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Spans that score less are dropped.
MIN_SCORE = 0.5

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


def is_card(found: Column) -> Column:
    return F.length(digits(found)).between(12, 19) & F.call_function("luhn_check", digits(found))


def is_phone(found: Column) -> Column:
    return F.length(digits(found)).between(9, 15)


def is_iban(found: Column) -> Column:
    """ISO 7064: the code's number, with the first four characters last, leaves 1 when divided by 97."""
    code = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        value = F.instr(F.lit(_ALPHABET), char) - 1
        return ((rest * F.when(value < 10, 10).otherwise(100) + value) % 97).cast("int")

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def _iban_rest() -> str:
    """What follows an IBAN's first four characters, as long as its country has it."""
    each = (
        rf"(?<=(?:{countries.replace(' ', '|')})[0-9]{{2}})(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return rf"(?:{'|'.join(each)})\b"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. score: without and with a context word nearby.

    rest is what a span holds after the pattern. The next search begins before it, so
    that a span which is not confirmed hides none that begins within it.
    """

    name: str
    needs: str
    pattern: str
    confirm: object
    score: tuple[float, float]
    context: str
    rest: str = ""


#: In the order in which spans with the same start are listed. Quantifiers that
#: can't give back characters are possessive, and look-behinds start a search only
#: where a run of characters starts, so that long runs take no more than linear time.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        (0.9, 1.0),
        r"mail|contact",
    ),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip, (0.6, 0.9), r"\bip\b|address|host|server"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", is_card, (0.8, 1.0), r"card|visa|credit|payment"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, (0.7, 1.0), r"phone|call|tel|fax|mobile"),
    Kind("iban", "", r"\b[A-Z]{2}[0-9]{2}", is_iban, (0.8, 1.0), r"iban|account|bank", _iban_rest()),
    # Nine digits in this form are too common to stand without a word that names them.
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, (0.3, 0.8), r"ssn|social security"),
)

_SPANS = "array<struct<kind: string, start: int, stop: int, score: double>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with a column `personal_data`: spans of kind, start, stop and score.

    Offsets count code points; stop is exclusive. Spans of one kind never overlap,
    those of different kinds may. They are ordered by start, then as in KINDS. A null or
    empty text has none. A column already named personal_data is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    some_digits = text.rlike("[0-9]")
    found = {}
    for kind in KINDS:
        wanted = F.contains(text, F.lit(kind.needs)) if kind.name == "email" else some_digits & F.contains(text, F.lit(kind.needs))
        # Computed in a step of its own, so that each pattern runs over the text once.
        found[f"_{kind.name}"] = F.when(wanted, F.regexp_extract_all(text, F.lit(_proposed(kind)), F.lit(0)))
    spans = [F.when(F.size(f"_{kind.name}") > 0, _spans(kind, text)).otherwise(F.array().cast(_SPANS)) for kind in KINDS]
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind.name, i)])

    def earlier(a: Column, b: Column) -> Column:
        ahead = (a.start < b.start) | ((a.start == b.start) & (rank[a.kind] < rank[b.kind]))
        return F.when(ahead, -1).otherwise(1)

    every = F.concat(*spans)
    ordered = F.when(F.size(every) > 1, F.array_sort(every, earlier)).otherwise(every)
    return docs.withColumns(found).withColumn("personal_data", ordered).drop(*found)


def _proposed(kind: Kind) -> str:
    return f"{kind.pattern}(?={kind.rest})" if kind.rest else kind.pattern


def _spans(kind: Kind, text: Column) -> Column:
    """The kind's confirmed spans: what lies between the matches tells where each one is."""
    between = F.split(text, _proposed(kind), -1)
    # Looked at, not consumed: the rest of the span, and the text after it.
    ahead = F.lit(rf"(?:{kind.pattern})(?=({kind.rest})((?s:.{{0,{CONTEXT_CHARS}}})))")
    rests = F.regexp_extract_all(text, ahead, F.lit(1)) if kind.rest else F.array().cast("array<string>")
    after = F.regexp_extract_all(text, ahead, F.lit(2))
    steps = F.arrays_zip(
        between.alias("gap"), F.col(f"_{kind.name}").alias("match"), rests.alias("rest"), after.alias("after")
    )
    empty = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(0).alias("free"), F.array().cast(_SPANS).alias("spans")
    )

    def last(*parts: Column) -> Column:
        return F.right(F.concat(*(F.right(part, F.lit(CONTEXT_CHARS)) for part in parts)), F.lit(CONTEXT_CHARS))

    def step(state: Column, pair: Column) -> Column:
        match, rest = F.coalesce(pair.match, F.lit("")), F.coalesce(pair.rest, F.lit(""))
        start = state.at + F.length(pair.gap)
        at = start + F.length(match)
        stop = at + F.length(rest)
        before = last(state.before, pair.gap)
        near = before.rlike(f"(?i){kind.context}") | F.coalesce(pair.after, F.lit("")).rlike(f"(?i){kind.context}")
        score = F.when(near, kind.score[1]).otherwise(kind.score[0])
        good = pair.match.isNotNull() & (score >= MIN_SCORE) & (start >= state.free)
        if kind.confirm:
            good &= kind.confirm(F.concat(match, rest))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), stop.alias("stop"), score.alias("score"))
        spans = F.when(good, F.concat(state.spans, F.array(span))).otherwise(state.spans)
        free = F.when(good, stop).otherwise(state.free)
        return F.struct(at.alias("at"), last(before, match).alias("before"), free.alias("free"), spans.alias("spans"))

    return F.aggregate(steps, empty, step, lambda state: state.spans)


def joined(spans: Column) -> Column:
    """kind:start:stop of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
