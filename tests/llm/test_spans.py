"""Personal data and secrets. All credentials, numbers and addresses here are made up for the tests."""

import time
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faretrail.llm import pii, queries, secret_scan


def naive_pii(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in digits(m[0])]
        total = sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(d)))
        if 16 <= len(d) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


def naive_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda x: (x[1], secret_scan.KINDS.index(x[0])))


pieces = st.sampled_from(
    ["a", ".", "@", "-", "b.c", "x@y.z", "@q.r", " ", "(", ")", "+", "+1 ", "7", "255", "256", "1.2.3.4", "4111111111111111", "4111 1111-1111 1111", "é", "²", "٣", "\n"]
)
secret_pieces = st.sampled_from(
    ["password", "Token", "API_key", "apikey", "ſecret", "=", ":", " ", '"', "'", "abcdef", "12345678", "deadbeef", "AKIA", "ABCD1234", "é", "g", "\n"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=25).map("".join))
def test_personal_data_patterns_match_plain_search(text):
    assert pii.base_spans(text) == naive_pii(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(secret_pieces, max_size=25).map("".join))
def test_secret_patterns_match_plain_search(text):
    assert [x[:3] for x in secret_scan.base_spans(text)] == naive_secrets(text)


@pytest.fixture(scope="module")
def field(spark):
    texts = [f"call +1 (212) 555-{1000 + i} or mail user{i}@host{i}.example.org from 10.0.{i % 250}.7, card 4111111111111111, total 12345678" for i in range(60)]
    return pii.fit_field(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_label_of_a_full_number_reaches_its_repeat(spark, field):
    text = "Call +1 (212) 555-0134 today. The office at 212 555 0134 is open; order 99887766 is not a phone."
    (row,) = spark.createDataFrame([(text,)], "text string").select(pii.pii_spans("text", field).alias("s")).collect()
    assert [(s.kind, text[s.start : s.end], s.base) for s in row.s] == [
        ("phone", "+1 (212) 555-0134", True),
        ("phone", "212 555 0134", False),
    ]


def test_repeats_beside_other_numbers_are_found(spark, field):
    full = "Call +1 212 555 0134 today. "
    texts = {
        full + "The office at 212 555 0134. 24 hours a day.": ["212 555 0134"],
        full + "In room 24 (212) 555 0134 is open.": ["(212) 555 0134"],
        full + "Numbers: 212 555 0134 212 555 0134 7.": ["212 555 0134", "212 555 0134"],
        full + "Order 212555013499 is not a phone.": [],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pii.pii_spans("text", field).alias("s")).collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.s if not s.base] for r in rows} == texts


def test_message_passing_is_exact_on_a_chain():
    import numpy as np

    rng = np.random.default_rng(3)
    unary, pair = rng.normal(size=(3, 2)), rng.normal(size=(2, 2, 2))
    got = pii.beliefs(unary, np.array([[0, 1], [1, 2]]), pair, rounds=60)
    joint = np.exp(unary[0][:, None, None] + unary[1][None, :, None] + unary[2][None, None, :] + pair[0][:, :, None] + pair[1][None])
    assert np.allclose(got[1], joint.sum((0, 2)) / joint.sum())


def test_guess_cost_prefers_structure(word_vocabulary):
    with open(word_vocabulary, encoding="utf-8") as f:
        ranks = secret_scan.ranked_words(f.read())
    cost = lambda v: secret_scan.guess_cost(v, ranks)
    assert cost("") == 0
    assert cost("summerhouse") < 9 < cost("x7Kq9vT2mZ4w")
    assert cost("qwertyuiop") < 7 and cost("aaaaaaaaaaaa") < 6 and cost("house2019-05-04") < 11


def test_credential_context_adds_costly_values_only(spark, word_vocabulary):
    texts = ['login passphrase: x7Kq9vT2mZ4w.', "the passcode is summerhouse", "pwd = sunshine1", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", secret_scan.secret_spans(spark, "text", word_vocabulary).alias("s")).collect()
    found = {r.text: [(r.text[x.start : x.end], x.base) for x in r.s] for r in rows}
    assert found == {texts[0]: [("x7Kq9vT2mZ4w", False)], texts[1]: [], texts[2]: [], None: [], "": []}


def test_masking_covers_overlapping_spans(spark, word_vocabulary):
    text = 'a token = "00112233445566778899aabbccdd" b'
    df = spark.createDataFrame([(text,), (None,)], "text string")
    masked = secret_scan.mask_secrets("text", secret_scan.secret_spans(spark, "text", word_vocabulary))
    assert {r[0] for r in df.select(masked).collect()} == {'a [SECRET]" b', None}


@pytest.fixture(scope="module")
def masked(spark, word_vocabulary):
    """Maps each text to the text with its secrets masked."""

    def mask(texts):
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        out = secret_scan.mask_secrets("text", secret_scan.secret_spans(spark, "text", word_vocabulary))
        return dict(df.select("text", out).collect())

    return mask


def test_no_part_of_a_value_stays_after_masking(masked):
    expected = {
        "password: hunter2x!Qz#19 and more": "[SECRET] and more",
        "my token=abc123! here": "my [SECRET]! here",
        "password='abc123!' here": "[SECRET]' here",
        "DB_PASSWORD=P@ssw0rd!x9": "DB_PASSWORD=[SECRET]",
        "pwd: passphrase: x7Kq9vT2mZ4w": "pwd: passphrase: [SECRET]",
        "token: one, two": "token: one, two",
    }
    assert masked(expected) == expected


def test_credential_words_inside_names_and_headers(masked):
    key = "wJa7rXUt/nFEMI+K7MDENG/bPxRfiCYz3kQ9LmVe"
    names = ("AWS_SECRET_ACCESS_KEY=", "DB_PWD=", "db2pwd: ", "userPwd = ", "Authorization: Bearer ")
    expected = {name + key: name + "[SECRET]" for name in names} | {"the bearer certificates of 1990": "the bearer certificates of 1990"}
    assert masked(expected) == expected


def test_guess_cost_alone_decides_on_letters_and_digits(masked):
    secrets = ("QwvTzrKLpXbnMh", "qwvtzrklpxbnmh", "QWVTZRKLPXBNMH", "83920174658213")
    expected = {f"pwd={s}": "pwd=[SECRET]" for s in secrets}
    prose = (
        "The secret is understanding what people want.",
        "Their secret is well-documented, the passphrase is (unfortunately) not.",
        "The token is **cryptographically** signed and the access key is confidential/internal.",
        "Das Passwort ist wahrscheinlich abgelaufen. Der Token ist verschlüsselt, das Secret ist selbstverständlich geheim.",
        "Passwort: Rechtsschutzversicherung",
        "La contraseña es obligatoria. Contraseña: desconocida. La contraseña es necesariamente larga.",
        "Le mot de passe est malheureusement perdu. Mot de passe: obligatoire",
        "The bearer authentication described above is straightforward.",
        "pwd=12345678 or pwd=qwertyuiop",
    )
    expected |= {p: p for p in prose}
    assert masked(expected) == expected


def test_reports_cover_every_document(spark, small):
    docs = {r.doc_id: r.text for r in queries.documents(spark, small).collect()}
    for job, kinds, naive in ((queries.personal_data, pii.KINDS, naive_pii), (queries.secrets, secret_scan.KINDS, naive_secrets)):
        rows = job(spark, small).collect()
        assert len(rows) == len(docs)
        for r in rows:
            expected = [k for k, *_ in naive(docs[r.doc_id])]
            assert [r[f"n_{k}"] for k in kinds] == [expected.count(k) for k in kinds]


def test_odd_documents(spark, odd_docs, field, word_vocabulary):
    both = odd_docs.select(pii.pii_spans("text", field).alias("p"), secret_scan.secret_spans(spark, "text", word_vocabulary).alias("s"))
    assert both.collect() == [([], [])] * odd_docs.count()
    assert pii.fit_field(odd_docs.limit(0)) is None


def test_long_unbroken_text_takes_linear_time(word_vocabulary):
    """A made-up minified line in which every few characters announce another value."""
    with open(word_vocabulary, encoding="utf-8") as f:
        words = secret_scan._words(f.read())
    took = []
    for n in (2_000, 20_000):
        began = time.process_time()
        secret_scan._scan("token=a," * n, lambda: words)
        took.append(time.process_time() - began)
    assert took[1] < 25 * took[0]
