from __future__ import annotations

import pytest

#: Made-up texts: odd ones, and numbers that look like personal data but belong to nobody.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "ONE two\nthree",
    "a b c d e f g h i j k l m n o p q r s t u v w x y z",
    "Élan vital, naïve café — 北京 is 北京\n\nélan VITAL",
    "same line here\nsame line here\nother line\nsame line here",
    "word " * 30_000,
    "x" * 200_000,
    "1 2 3 4 5 6 7 8 9 " * 2_000,
    "write to jo.doe+x@mail.example.com. or a@b.c_d@e.f, 10.0.0.256 1.2.3.4.5",
    "é card 4111 1111 1111 1111 and 4111-1111-1111-1112; call +1 (555) 010-9999 ok +12",
    "iban GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33, ssn 078-05-1120 or 078-05-1121",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts. Extra columns have names that operators use for their results."""

    def build(texts: list[str | None] = ODD_TEXTS, sources: list[str | None] | None = None):
        sources = sources or [None if i % 5 == 0 else f"s{i % 3}" for i in range(len(texts))]
        rows = [(i, t, s, None, 1.5) for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, component string, shard double")

    return build
