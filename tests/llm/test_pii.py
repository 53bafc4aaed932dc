from __future__ import annotations

import re

from contrail.llm.pii import find_personal_data, joined
from tests.llm.conftest import ODD_TEXTS


def digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
}


def brute_force(text: str | None) -> str:
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, (pattern, good)) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "")
        if good(m[0])
    ]
    return ",".join(name for _, _, name in sorted(found))


def test_base_kinds_agree_with_brute_force(documents):
    # Made-up numbers.
    texts = [t for t in ODD_TEXTS if len(t or "") < 100_000]
    texts += [
        "4111111111111111", "x@y.z@a.b", "a@b.c..d@e.f", "%@a.b", "1.2.3.4", "01.002.0255.4", "99999999999999.1.1.1",
        "+1-2.3 (4) 5678901 +44 20 7946 0958 60 ", "12 34 56 78 90 12 34 56 78 90 12", "é@a.b 😀 a@b.co 5555555555554444",
    ]
    found = find_personal_data(documents(texts))
    rows = found.selectExpr("doc_id", "filter(personal_data, s -> s.kind in ('email', 'ip', 'card', 'phone')) AS base")
    assert dict(rows.select("doc_id", joined(rows.base)).collect()) == {i: brute_force(t) for i, t in enumerate(texts)}


def test_checksums_and_context_decide(documents):
    found = find_personal_data(documents()).where("doc_id = 14").first().personal_data
    text = ODD_TEXTS[14]
    spans = {(s.kind, text[s.start : s.stop]) for s in found}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in spans
    assert not any("7654 33" in span for kind, span in spans if kind == "iban")
    assert ("ssn", "078-05-1120") in spans and ("ssn", "078-05-1121") in spans


def found_in(documents, kind: str, texts: list[str]) -> list[list[str]]:
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    return [[row.text[s.start : s.stop] for s in row.personal_data if s.kind == kind] for row in rows]


def test_ibans_end_where_their_country_ends_them(documents):
    # Made-up payments, with the numbers that banks print as examples.
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    texts = [f"{gb} EUR 500", f"{gb} I paid", f"{gb} {de} {gb}", f"to SE24 {gb}.", f"{de}0", f"ref DE12 AB34 {de}"]
    assert found_in(documents, "iban", texts) == [[gb], [gb], [gb, de, gb], [gb], [], [de]]


def test_context_is_near_on_either_side(documents):
    # Made-up numbers.
    one, two, three = "078-05-1120", "078-05-1121", "078-05-1122"
    far = "x" * 40
    texts = [f"ssn {one}, {two}, {three}", f"{one} is my SSN", f"ssn {far} {one}", f"{one} {far} ssn", f"{one} 😀\n{two} ssn"]
    assert found_in(documents, "ssn", texts) == [[one, two, three], [one], [], [], [one, two]]


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
