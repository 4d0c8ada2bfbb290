import hashlib
import random
import re

import pytest

from postgrain.llm import personal

# The plain forms that the scan must agree with.
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _plain(kind, text):
    for m in re.finditer(FORMS[kind], text):
        digits = re.sub("[^0-9]", "", m[0])
        if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
            yield m.span()


def test_known_forms_equal_the_plain_expressions():
    rng = random.Random(7)
    # Made up for the test: addresses and numbers in pieces, so that matches touch and fail.
    pieces = ["a@b.c", "@", "x.y+z@q-1.example.com", ".", "1.2.3.4", "0001.02.3.255", "256", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (212) 555-0100", "+", " ", "é", "-", "(", "9", "user", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        found = personal.known_spans(text)
        assert found == {kind: list(_plain(kind, text)) for kind in FORMS}, text


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000 + "@", "1" * 200_000, "+1" + " " * 200_000, "1.1." * 50_000, "x" * 200_000 + " 1"):
        assert sum(map(len, personal.known_spans(text).values())) <= 50_000
        list(personal.instances(text, {kind: [] for kind in personal.KINDS}))


def test_context_finds_identifiers_without_a_known_form(spark):
    # Made up for the test: "call desk" introduces phone numbers and, once, an unknown identifier.
    texts = [f"please call desk +1 212 555 01{i:02d} now" for i in range(9)]
    texts += ["please call desk KX-4471-99Z now", "room KX-1234-11Z is free", None, "", "", "build 20240101 done"]
    docs = spark.createDataFrame([(i % 14, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, row string")
    rows = personal.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    by_spans = {r.spans: r for r in rows}
    assert "id:17:28" in by_spans and by_spans["id:17:28"].n_id == 1
    assert sum(r.n_id for r in rows) == 1 and sum(r.n_phone for r in rows) == 9
    for r in rows:
        base = ",".join(s for s in r.spans.split(",") if s and not s.startswith("id:"))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    masked = [r.text for r in personal.mask_personal_data(docs).collect()]
    assert sorted(str(t) for t in masked) == sorted(
        ["please call desk <phone> now"] * 9 + ["please call desk <id> now"] + [str(t) for t in texts[10:]])
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_found_identifiers_teach_patterns_and_names_introduce_values(spark):
    # Made up for the test: numbers first seen where phone numbers stand recur after "passport no".
    texts = [f"please call desk +1 212 555 01{i:02d} now" for i in range(20)]
    texts += [f"please call desk KX-4471-{i}9Z now" for i in range(4)]
    texts += [f"his passport no KX-4471-{i}9Z expired" for i in range(4)]
    texts += [f"contact=user{i}@mail.example" for i in range(5)]
    texts += [f"version no 202401{i}" for i in range(10, 30)]  # "no" alone tells little
    wanted = {"his passport no QT-9902-55B expired": "id:16:27", "contact=12345678 today": "id:8:16",
              'contact="87654321" today': "id:9:17", "build=20240101 done": "", "version no 20240131": ""}
    docs = spark.createDataFrame(list(enumerate([*texts, *wanted])), "doc_id int, text string")
    got = {r.doc_id: r.spans for r in personal.find_personal_data(docs).collect()}
    assert {text: got[len(texts) + i] for i, text in enumerate(wanted)} == wanted


def test_scores_of_strings_equal_brute_force(spark):
    rng = random.Random(9)
    found = [(f"s{rng.randrange(60)}", rng.sample([f"p{i}" for i in range(12)], rng.randint(0, 2)), rng.random() < 0.2)
             for _ in range(250)]
    seeds = {string for string, _, seed in found if seed}
    members = {}
    for string, patterns, _ in found:
        for pattern in patterns:
            members.setdefault(pattern, set()).add(string)
    score = {string: float(string in seeds) for strings in members.values() for string in strings}
    for _ in range(personal.ROUNDS):
        wrong = dict.fromkeys(score, 1.0)
        for strings in members.values():
            if sum(score[s] >= personal.SURE for s in strings) >= personal.MIN_SEEDS:
                for s in strings:
                    wrong[s] *= 1 - sum(score[t] for t in strings) / (len(strings) + 1)
        score = {s: 1.0 if s in seeds else 1 - w for s, w in wrong.items()}
    want = {s: x for s, x in score.items() if s not in seeds}
    df = spark.createDataFrame(found, "string string, patterns array<string>, seed boolean")
    got = {r.string: r.score for r in personal.score_strings(df).collect()}
    assert len(want) > 5 and max(want.values()) > 0.5
    assert got == pytest.approx(want)
