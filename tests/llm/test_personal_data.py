"""Personal data spans against Python's own regular expressions.  All numbers and addresses are made up."""

import random
import re

from accesslens.llm import personal_data


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    """Base spans by a plain search."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0])]


def _found(spark, made):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id int, text string, spans string")
    return {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}


def test_base_spans_against_a_plain_search(spark, texts):
    random.seed(21)
    bits = ["a.b@c.de", "@", ".", "x", "1.2.3.4", "256", "0", "4111111111111111", "4111-1111 1111 1111", " ", "-", "+1 (212) 555-0100",
            "+", "_", "é", "日", "😀", "7", "12", ").", "a@b.c_d@e.f", "\n", "000.1.2.255", "card "]
    made = ["".join(random.choices(bits, k=random.randrange(1, 25))) for _ in range(600)]
    made += ["a@b.c " * 700, "1" * 3000, "a" * 50_000, "a@" + "b." * 9000 + "c", "+1" + " " * 9000, "1.2.3.4." * 900, *texts]
    rows = _found(spark, made)
    assert len(rows) == len(made)
    for i, text in enumerate(made):
        assert [(s["kind"], s["start"], s["end"]) for s in rows[i] if s["base"]] == _plain(text), text[:80]
        order = [("email", "ip", "card", "phone", "iban", "ssn").index(s["kind"]) for s in rows[i]]
        assert order == sorted(order) and all(0.5 <= s["score"] <= 1 for s in rows[i])


def test_checksums_and_context(spark):
    cases = {
        "IBAN DE89 3704 0044 0532 0130 00.": [("iban", 5, 32)],
        "IBAN DE88 3704 0044 0532 0130 00.": [],
        "GB82WEST12345698765432": [("iban", 0, 22)],
        "4111111111111111 5500005555555559": [("card", 0, 16), ("card", 17, 33)],
        "4111111111111112 5500005555555559": [("card", 17, 33)],
        "amex 378282246310005": [("card", 5, 20)],
        "part 378282246310005": [],
        "Call 0171 2345678 now": [("phone", 5, 17)],
        "Lot 0171 2345678 now": [],
        "SSN: 219-09-9999": [("ssn", 5, 16)],
        "SSN: 000-09-9999": [],
        "page 219-09-9999": [],
    }
    rows = _found(spark, list(cases))
    assert {t: [(s["kind"], s["start"], s["end"]) for s in rows[i]] for i, t in enumerate(cases)} == cases
    score = lambda t: _found(spark, [t])[0][0]["score"]
    assert score("credit card 4111 1111 1111 1111") > score("number 4111 1111 1111 1111")


def test_odd_rows(odd_docs, no_docs):
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0
