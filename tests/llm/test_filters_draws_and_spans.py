"""Filter audits, target-like draws and personal data against plain brute force, on rows made up here."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starling.llm import filteraudit, pii, resampling

DOCS = "doc_id bigint, source string, text string"


def invented_texts(seed: int, n: int) -> list[tuple]:
    """Texts of invented words with capitals, marks and copies; nulls and empty texts among them."""
    pick = random.Random(seed)
    rows = [(1, "a", None), (2, "a", ""), (3, None, ""), (4, "b", " \t\n"), (5, "", "ÄÖÜ $"), (6, "b", "x" * 200_000)]
    for number in range(7, n):
        words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 3))) for _ in range(pick.choice([3, 30, 49, 50, 51, 90]))]
        text = pick.choice([" ", "\n", "  "]).join(words)
        text = text.upper() if pick.random() < 0.1 else text + pick.choice(["", "", " 5%", " A|B"])
        rows.append((number, pick.choice(["a", "b", None]), pick.choice(rows)[2] if pick.random() < 0.3 else text))
    return rows


@pytest.fixture(scope="module")
def texts():
    return invented_texts(4, 160)


@pytest.fixture(scope="module")
def docs(spark, texts):
    clashing = {n: F.lit("x") for n in ("id", "part", "failed", "digest", "word", "n", "score", "spans", "place")}
    return spark.createDataFrame(texts, DOCS).repartition(5).withColumns(clashing)


def test_orders_through_the_lattice_are_counted():
    reaching, leaving = filteraudit.path_counts(4)
    sizes = [state.bit_count() for state in range(16)]
    assert reaching.tolist() == [math.factorial(n) for n in sizes]
    assert leaving.tolist() == [math.factorial(4 - n) for n in sizes]


def test_audit_equals_filtering_in_every_order(docs, texts):
    first: dict[str, int] = {}
    for number, _, text in texts:
        first.setdefault(text or "", number)
    parts = defaultdict(list)
    for number, source, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < number}
        parts[source or ""].append(({f for f in fails if fails[f]}, number % 3 == 0))
    expected, shapley = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shapley[part, name] += len(gone)
                failing = sum(name in f for f, _ in members)
                expected[part, order, step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for f, _ in members),
                                               sum(mark for _, mark in gone))
    failed = filteraudit.failed_filters(docs).withColumn("good", F.when(F.col("id") % 3 == 0, True))
    made = filteraudit.audit(failed, marks=["good"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:8] for r in made} == expected and len(made) == len(expected)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in made)
    assert filteraudit.audit(filteraudit.failed_filters(docs.limit(0))).count() == 0


def test_copies_fail_after_the_smallest_id(spark):
    rows = [(2, "a", "t"), (1, "b", "t"), (1, "b", "t"), (None, "c", "t"), (3, "a", None), (4, "a", "")]
    found = filteraudit.failed_filters(spark.createDataFrame(rows, DOCS)).collect()
    later = sorted((r["id"] for r in found if r["failed"] & filteraudit.LATER_COPY))
    assert later == [2, 4] and len(found) == len(rows)


def plain_weights(texts: list[tuple], target: list[str]) -> dict[int, tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return words, [crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    corpus = Counter(b for _, _, text in texts for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    size, aim = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * aim)))
    made = {}
    for number, _, text in texts:
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        drawn = int(sha256(f"7:{number}".encode()).hexdigest()[:8], 16)
        made[number] = (len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))))
    return made


@pytest.mark.parametrize("frequent", [1, 40, 10**9])  # every word in the vocabulary, some, or none
def test_draw_equals_plain_weights(spark, monkeypatch, docs, texts, frequent):
    monkeypatch.setattr(resampling, "LEAST_COUNT", frequent)
    monkeypatch.setattr(resampling, "PAIRED_WORDS", 100)
    target = ["abc Ab abc de", "é abc abc", None]
    expected = plain_weights(texts, target)
    made = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r["id"]: tuple(r)[1:5] for r in made} == expected
    fit = sorted((-v[3], number) for number, v in expected.items() if v[0] >= 20)
    assert {r["id"]: r["rank"] for r in made if r["rank"]} == {n: k for k, (_, n) in enumerate(fit[:len(fit) // 4], 1)}


def test_draw_from_nothing_and_from_repeated_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(spark.createDataFrame([], DOCS), target).count() == 0
    text = " ".join(f"w{n}" for n in range(20))
    rows = [(1, "a", text)] * 4 + [(None, "a", text)] * 4
    made = resampling.resample(spark.createDataFrame(rows, DOCS), target).collect()
    assert sorted(r["rank"] for r in made if r["rank"]) == [1, 2] and len(made) == 8


def plain_spans(text: str) -> list[tuple]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(sum(divmod(int(c) * (2 if k % 2 else 1), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda f: 13 <= len(digits(f)) <= 19 and luhn(digits(f))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 9 <= len(digits(f)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in rules for m in re.finditer(pattern, text) if fits(m[0])]


def test_spans_of_random_texts_equal_plain_patterns():
    pick = random.Random(8)
    pieces = ["@", ".", "a", "b-", "_", "%", " ", "\n", "é", "+", "1", "25", "300", "(", ")", "-", "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(1, 14)))
        found = [(s["kind"], s["start"], s["end"]) for s in pii.find(text) if s["kind"] in pii.BASE_KINDS]
        assert found == plain_spans(text), text


@pytest.mark.parametrize(("text", "kinds"), [  # all numbers are made up or published as examples
    ("My IBAN is DE89 3704 0044 0532 0130 00.", ["iban"]),
    ("Code DE88 3704 0044 0532 0130 00.", []),
    ("Call me: 030 1234567, after six", ["local_phone"]),
    ("Rooms 030 1234567 are free", []),
    ("Her social security number is 219-09-9999", ["identity_number"]),
    ("Part 219-09-9999", []),
    ("server 2001:4860:4860::8888 is up", ["ipv6"]),
    ("at 10:30:15 or 12:45", []),
    ("Order 4111 1111 1111 1111", ["card"]),
    ("12 4111 1111 1111 1111 is the credit card", ["card_in_number"]),
    ("x" * 300_000, []), ("7" * 300_000, []), ("300." * 100_000, []), ("+1 " + " " * 300_000, []), ("a.b" * 100_000 + "@", []), ("A1" * 150_000, []),
    ("@" * 100_000, []), ("a:" * 150_000, []), ("1 " * 150_000, []),
])
def test_checksums_and_words_nearby_decide(text, kinds):
    assert [s["kind"] for s in pii.find(text)] == kinds


def test_words_nearby_change_the_score():
    score = lambda text: pii.find(text)[0]["score"]
    assert score("pay by card 4111111111111111") > score("see 4111111111111111") > score("isbn 4111111111111111") == pii.THRESHOLD


def test_every_row_has_its_spans(docs, texts, spark):
    made = pii.personal_data(docs).collect()
    assert len(made) == len(texts) and all(r["spans"] == [] for r in made if r["id"] < 7)
    assert pii.personal_data(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a", "é a@b.cd")] * 2 + [(None, "a", None)], DOCS)
    assert sorted((r["id"] or 0, [(s["start"], s["end"]) for s in r["spans"]]) for r in pii.personal_data(twice).collect()) == [
        (0, []), (1, [(2, 8)]), (1, [(2, 8)])]
