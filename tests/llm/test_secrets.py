import random

import pytest

from playstar.llm.secrets import CANDIDATE, find_secrets, fit_secret_model

WORDS = "the build server reads its settings from this file before each release".split()


def made_up_finding(rng):
    """An invented key after an assignment, or an invented checksum or number in prose."""
    value = "".join(rng.choices("0123456789abcdef", k=40))
    secret = rng.random() < 0.5
    lead = rng.choice(["token = \"", "password: "]) if secret else rng.choice(["commit ", "checksum of "])
    return " ".join(rng.choices(WORDS, k=5)) + " " + lead, value, "\" " + " ".join(rng.choices(WORDS, k=5)), "conf/app", secret


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [made_up_finding(rng) for _ in range(400)] + [(None, "abc123456789", None, None, None)]
    return fit_secret_model(spark.createDataFrame(
        rows, "before string, candidate string, after string, path string, is_secret boolean"))


def test_held_out_findings_and_odd_rows(spark, model):
    rng, rows, expected = random.Random(2), [(-1, None, 0), (-2, "", 0), (-3, "a1" * 100_000 + " x", 0)], set()
    for i in range(200):
        before, value, after, _, secret = made_up_finding(rng)
        rows.append((i, "Some prose.\n" + before + value + after, 0))
        if secret:
            expected.add((i, 12 + len(before), 40))
    frame = spark.createDataFrame(rows, "doc_id long, text string, features int")
    got = {(r.doc_id, r.start, r.length) for r in find_secrets(frame, model).collect() if r.doc_id >= 0}
    assert len(got & expected) > 0.97 * len(expected) and len(got - expected) < 0.03 * len(expected)
    assert find_secrets(frame.limit(0), model).collect() == []


@pytest.mark.parametrize("text,values", [
    # made-up keys and passwords
    ("api_key=AbC123dEf456GhI789", ["AbC123dEf456GhI789"]),
    ("AWS_SECRET=AbC123dEf456==\nDB_PASSWORD = 'correcthorse'", ["AbC123dEf456==", "correcthorse"]),
    ("/login?user=ann&token=a1b2c3d4e5f6g7", ["ann", "a1b2c3d4e5f6g7"]),
    ('{"password": "p@ss!w"}', ["p@ss!w"]),
    ("commit 0123456789abcdef and https://a1b2c3d4e5f6g7", ["0123456789abcdef", "//a1b2c3d4e5f6g7"]),
])
def test_candidates_are_the_values_alone(text, values):
    assert [m[m.lastgroup] for m in CANDIDATE.finditer(text)] == values
