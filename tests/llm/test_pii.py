"""Pseudonyms keep format and validity, link equal values, and leave other text alone.  All values are made up."""

from __future__ import annotations

import re
from datetime import date

from earnedflow.llm.pii import permuted, pseudonymize, pseudonymized

KEY = b"made up for the test"
VALUES = {
    "email": "jo.doe7@mail.example.com", "iban": "GB82 WEST 1234 5698 7654 32", "date": "2021-02-28", "ip": "192.0.2.17",
    "ssn": "078-05-1120", "phone": "+1 (202) 555-0143", "card": "4111 1111 1111 1111",
}


def test_feistel_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(i, size, KEY, "t") for i in range(size)) == list(range(size))


def test_each_kind_keeps_its_format():
    for kind, value in VALUES.items():
        text, found = pseudonymized(f"see {value}, or ({value}).", KEY)
        new = re.fullmatch(r"see (.*), or \((.*)\)\.", text)
        assert found == {kind: 2} and new[1] == new[2] != value
        if kind != "ip":
            shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", s.partition("@")[0])))
            assert shape(new[1]) == shape(value)
        assert pseudonymized(new[1], KEY)[1] == {kind: 1}, "still valid"
        assert pseudonymized(value, b"another key")[0] != new[1]
    assert date.fromisoformat(pseudonymized("2021-02-28", KEY)[0])
    day = pseudonymized("28/02/2021", KEY)[0].split("/")
    assert "-".join(day[::-1]) == pseudonymized("2021-02-28", KEY)[0]


def test_each_way_to_write_a_phone_number():
    for value in ("+1 (202) 555-0143", "+44 20 7946 0958", "(202) 555-0143", "(202)555.0143", "202-555-0143", "202.555.0143"):
        new, found = pseudonymized(value, KEY)
        assert found == {"phone": 1} and new != value and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", value)


def test_cards_beside_other_digits():
    for card in ("4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"):
        new = pseudonymized(card, KEY)[0]
        for text in ("{} 12/25", "{} 12/25 737", "{}-12/25", "12/25 {}", "no. 7 {}", "{} 12/25, {} 01/27"):
            assert pseudonymized(text.format(card, card), KEY) == (text.format(new, new), {"card": text.count("{}")}), (text, card)
    numbers = "10 12 15 18 22 25 31 40 44 57 61 68 70 75 83 90 91 96"
    assert pseudonymized(numbers, KEY) == (numbers, {})


def test_each_kind_beside_every_other_and_beside_plain_text():
    values = VALUES | {"phone": "+44 20 7946 0958", "iban": "BE68 5390 0754 7034"}
    new = {kind: pseudonymized(value, KEY)[0] for kind, value in values.items()}
    for kind, value in values.items():
        for other in values:
            expected = (f"{new[kind]} {new[other]}", {kind: 2} if kind == other else {kind: 1, other: 1})
            assert pseudonymized(f"{value} {values[other]}", KEY) == expected
        for after in ("10 times", "AND more", "and 7", "2021", "x"):
            for before in ("call", "no. 12", "A1"):
                assert pseudonymized(f"{before} {value} {after}", KEY) == (f"{before} {new[kind]} {after}", {kind: 1})


def test_phone_numbers_are_linked_however_they_are_written():
    digits = lambda text: re.sub("[^0-9]", "", pseudonymized(text, KEY)[0])
    assert digits("+44 20 7946 0958") == digits("+442079460958") == digits("+44 (20) 7946-0958")
    assert digits("+1 202 555 0143") == digits("+12025550143") == "1" + digits("(202) 555-0143") == "1" + digits("202-555-0143")
    assert digits("+351 21 123 4567") == digits("+351211234567")


def test_date_in_a_timestamp():
    new = pseudonymized("2021-02-28", KEY)[0]
    assert pseudonymized("at 2021-02-28T10:00:00Z", KEY) == (f"at {new}T10:00:00Z", {"date": 1})
    for text in ("2021-02-28Tue", "2021-02-28x", "078-05-1120T1", "192.0.2.17T1", "4111111111111111T1"):
        assert pseudonymized(text, KEY) == (text, {})


def test_other_text_stays():
    for text in ("", "no data", "4111 1111 1111 1112", "31/02/2021", "300.1.2.3", "GB82 WEST 1234 5698 7654 33", "a@b", "12345",
                 "000-12-3456", "x4111111111111111"):
        assert pseudonymized(text, KEY) == (text, {})


def test_long_text_and_empty_table(spark):
    text = "see 4111 1111 1111 1111 or 7 more, " * 30_000
    new, found = pseudonymized(text, KEY)
    assert found == {"card": 30_000} and len(new) == len(text)
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string"), KEY).count() == 0


def test_rows(spark):
    rows = [(1, VALUES["card"], 1), (2, None, 1), (None, "card " + VALUES["card"], 1), (3, "", 1)]
    got = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, n_card int"), KEY).collect()
    new = pseudonymized(VALUES["card"], KEY)[0]
    assert [(r.doc_id, r.text, r.n_card) for r in got] == [(1, new, 1), (2, None, 0), (None, "card " + new, 1), (3, "", 0)]
