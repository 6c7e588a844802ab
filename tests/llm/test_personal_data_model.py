"""The trained part of the search for personal data.  All names, addresses and numbers are made up for the test."""

import random

from spanlake.llm import jobs, personal_data


def card(source: random.Random) -> str:
    digits = [4, *source.choices(range(10), k=14)]
    digits.append(next(d for d in range(10) if personal_data.passes_luhn("".join(map(str, [*digits, d])))))
    return "".join(map(str, digits))


def documents(spark, seed: int, rows: int):
    """Texts with one value each, written in many ways, or with something that only looks like one."""
    source, data = random.Random(seed), []
    for i in range(rows):
        number, phone = card(source), "".join(source.choices("23456789", k=10))
        name = "".join(source.choices("abcdefgh", k=6))
        quads = [number[k : k + 4] for k in range(0, 16, 4)]
        wrong = number[:-1] + str((int(number[-1]) + 1) % 10)
        kinds = [
            (f"write to {name} (at) example (dot) org today", f"{name} (at) example (dot) org"),
            (f"write to {name}@example.org today", f"{name}@example.org"),
            (f"paid with {'.'.join(quads)} yesterday", ".".join(quads)),
            (f"paid with {' '.join(quads)} yesterday", " ".join(quads)),
            (f"please call {phone[:3]} {phone[3:6]} {phone[6:]} now", f"{phone[:3]} {phone[3:6]} {phone[6:]}"),
            (f"order number {wrong} was sent", None),
            (f"part {phone[:3]} {phone[3:6]} {phone[6:]} is out of stock", None),
        ]
        data.append((i, *kinds[i % len(kinds)]))
    return spark.createDataFrame(data, "doc_id long, text string, expected string")


def test_loose_forms_are_found_in_unseen_texts(spark):
    redactor = personal_data.train(documents(spark, 1, 1400))
    found = personal_data.find_personal_data(documents(spark, 2, 350), redactor).collect()
    right = [[r.text[s.begin : s.end] for s in r.pii_spans] == ([r.expected] if r.expected else []) for r in found]
    assert sum(right) >= 0.97 * len(right)


def test_a_card_after_a_phone_number_is_found(spark):
    """The plain patterns read both as one number; the candidates of one pattern overlap."""
    redactor = personal_data.train(documents(spark, 3, 1400))
    text = "+1 212 555 0101 4111 1111 1111 1111"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), redactor).first()
    assert "4111 1111 1111 1111" in [text[s.begin : s.end] for s in found.pii_spans if s.kind == "card"]


def test_tables_without_candidates(spark, scratch):
    for name, rows in (("empty", []), ("plain", [(1, None), (2, ""), (3, "nothing to see")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
        found = jobs.document_personal_data(spark, f"{scratch}/{name}").collect()
        assert sorted((r.doc_id, r.n_email, r.spans) for r in found) == [(i, 0, "") for i, _ in rows]
