"""Secrets in code and settings. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from partweave.llm.secret_scan import all_secrets, find_secrets, fixed_secrets

PLAIN = (("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
          lambda m: len(m[2]) >= 12),
         ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
         ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16))


def plainly(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(PLAIN) for m in pattern.finditer(text) if good(m)]
    return sorted(found)


def test_fixed_kinds_equal_the_plain_patterns():
    draw = random.Random(3)
    bits = ["token", "TOKEN", "ſecret", "api_key", "apiKey", "password", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5", "0a1b2c3d", "f" * 9,
            "é", "😀", "\n", "xyz.", "AKI", "K"]
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 12)))
        assert fixed_secrets(text) == plainly(text), text


FOUND = {
    'db_password = "tr0ub4dor&3"': "tr0ub4dor&3",
    "  'clientSecret' => 'p9!xk2#mm',": "p9!xk2#mm",
    '{"passphrase": "correct horse 9 battery"}': "correct horse 9 battery",
    "export SMTP_PASS=h4nter-two!": "h4nter-two!",
    'config["db_pwd"] := `aB3$dE6&hI9`': "aB3$dE6&hI9",
    'K = "zX81-spectrum!"\nother = 1\nlogin(password=K)': "zX81-spectrum!",
    'a = "q7#Lm2!pRs"\nb = a\nconn.secret = b': "q7#Lm2!pRs",
    'part = "u5&Gh1?kTv"\npassword = "${part}"': "u5&Gh1?kTv",
    'password = "ab1!" + "cD3?eF5&gH"': "cD3?eF5&gH",
}


@pytest.mark.parametrize("text", FOUND)
def test_literals_with_sensitive_names(text):
    fixed, spans = all_secrets(text)
    assert FOUND[text] in [text[a:b] for a, kind, b in spans if kind == 3]
    assert [s for s in spans if s[1] < 3] == fixed


@pytest.mark.parametrize("text", [
    'password_hint = "first pet 2009"', 'token_count = 123456', 'password = "changeme123"', "password: your-password-1",
    'secret_name = "prod/db-7"', "The secret: patience and practice.", 'url = "https://x.example/a?b=1"', "password = get_password()",
    'title = "zX81-spectrum!"', "password = K", "", "= : =>", 'a = b\nb = a\npassword = a'])
def test_harmless_assignments(text):
    assert [s for s in all_secrets(text)[1] if s[1] == 3] == []


@pytest.mark.parametrize("text", ["token=1&" * 100_000, "a=" * 300_000, "a:b" * 200_000, "x" * 800_000, " " * 800_000 + "=", '="' * 300_000,
                                  "a = b + " * 100_000, "password" + " " * 500_000, "f" * 800_000, "a='\\" * 100_000, "k=v;" * 150_000])
def test_long_texts_take_seconds(text):
    start = time.monotonic()
    all_secrets(text)
    assert time.monotonic() - start < 20


def test_every_row_gives_a_row(odd_docs, no_docs):
    rows = find_secrets(odd_docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in odd_docs.collect())
    assert {r["base_sha256"] for r in rows if not r["spans"]} == {hashlib.sha256(b"").hexdigest()}
    assert find_secrets(no_docs).collect() == []
