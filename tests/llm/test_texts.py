"""Personal data, quality rules and quoted conversations."""

from __future__ import annotations

import random
import re
import time
from math import comb

import pytest
from pyspark.sql import functions as F

from partweave.llm.private_spans import (all_spans, find_private_spans, fit_classifier, fixed_spans, label_by_agreement,
                                         mask_private_spans, passes_luhn)
from partweave.llm.quality_rules import drop_low_quality, judge_quality, most_rejections
from partweave.llm.quote_threads import build_conversations


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_fixed_patterns_equal_their_plain_form():
    r = random.Random(5)
    for alphabet in ("a1.@ b-%_", "01.2", "12 -3+().", "+1 2()-", "a@.b@c,é٣1"):
        for _ in range(8000):
            text = "".join(r.choice(alphabet) for _ in range(r.randint(0, 30)))
            assert fixed_spans(text) == plain_spans(text), text


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_unreliable_labelers_are_found_out():
    import numpy as np
    r = np.random.default_rng(1)
    truth = r.random(4000) < 0.3
    votes = np.stack([np.where(r.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.9, 0.5)], axis=1)
    likely = label_by_agreement(votes, np.ones(4000))
    assert ((likely > 0.5) == truth).mean() > 0.93


def test_credentials_and_masks(store, odd_docs, no_docs):
    r = random.Random(2)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))  # made-up credentials
    docs = store([(i, f'Text with token = "{key()}" and mail a.b@c.example.') for i in range(40)]
                 + [(i, f"Plain words, number {r.randrange(10**16, 10**17)} and supercalifragilistic-words2") for i in range(40, 90)],
                 "doc_id long, text string")
    classifier = fit_classifier(docs)
    rows = find_private_spans(docs, classifier).collect()
    assert all((row.n_secret, row.n_email) == ((1, 1) if row.doc_id < 40 else (0, 0)) for row in rows)
    masked = {row.doc_id: row.text for row in mask_private_spans(docs, classifier).collect()}
    assert masked[0] == 'Text with token = "<SECRET>" and mail <EMAIL>.' and masked[40].startswith("Plain words, number")
    assert find_private_spans(odd_docs, classifier).count() == odd_docs.count()
    assert mask_private_spans(odd_docs, classifier).where("doc_id = 0").first().text is None
    assert not any(fit_classifier(no_docs)) and find_private_spans(no_docs, fit_classifier(no_docs)).count() == 0


def test_values_of_cue_words_are_judged(store):
    r = random.Random(8)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))  # all credentials here are made up
    forms = ["api_key=KEY and more", "see http://a.example/x?token=KEY&page=2", 'token = "KEY"', "password: Summer2024.", "DB_PASSWORD=hunter2",
             'the passphrase: "correct horse battery staple" is', "Authorization: Bearer KEY"]
    texts = [f.replace("KEY", key()) for f in forms for _ in range(10)]
    plain = [f"The key: patience. Order {r.randrange(10**20, 10**21)} has some-harmless-slug-number-{i}" for i in range(60)]
    docs = store([*enumerate(texts + plain)], "doc_id long, text string")
    masked = {row.doc_id: row.text for row in mask_private_spans(docs, fit_classifier(docs)).collect()}
    assert [masked[i] for i in range(0, 70, 10)] == [
        "api_key=<SECRET> and more", "see http://a.example/x?token=<SECRET>&page=2", 'token = "<SECRET>"', "password: <SECRET>.",
        "DB_PASSWORD=<SECRET>", 'the passphrase: "<SECRET>" is', "Authorization: Bearer <SECRET>"]
    assert [masked[i + 70] for i in range(60)] == plain


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture()
def labelled(store):
    """Good texts and junk with many symbols, in one language; another language has few texts."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
    rows = [(i, " ".join(word() + ("###" if i % 10 == 0 else "") for _ in range(60)), "en" if i < 3000 else "fr") for i in range(3100)]
    return store(rows, "doc_id long, text string, lang string"), store(
        [(i, int(i % 10 != 0)) for i in range(3100)], "doc_id long, quality int")


def test_measures(store):
    r = random.Random(6)
    texts = ["".join(r.choice("ab  \n\t#é\x0b|") for _ in range(r.randint(0, 80))) for _ in range(300)] + ["a b c " * 40]
    docs = store([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = store([], "doc_id long, quality int")
    for row in judge_quality(docs, labels).collect():
        measured = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert measured == plain_measures(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (not row.base_failed)


def test_junk_goes_where_cutoffs_are_proven(labelled):
    docs, labels = labelled
    kept = {row.doc_id for row in drop_low_quality(docs, labels).collect()}
    assert kept == {i for i in range(3100) if i % 10 or i >= 3000}


def test_a_few_hundred_known_texts_are_enough(store):
    sizes = {"de": 240, "en": 900, "es": 240, "fr": 240, "it": 120}
    rows = [(lang, i % 10 == 0) for lang, n in sizes.items() for i in range(n * 10 // 9)]
    docs = store([(i, " ".join(f"word{j}" + "##" * junk for j in range(60)), lang) for i, (lang, junk) in enumerate(rows)],
                 "doc_id long, text string, lang string")
    labels = store([(i, int(not junk)) for i, (_, junk) in enumerate(rows)], "doc_id long, quality int")
    kept = {row.doc_id for row in drop_low_quality(docs, labels).collect()}
    assert kept == {i for i, (lang, junk) in enumerate(rows) if not junk or lang == "it"}


def test_rejections_are_exact(spark):
    for known, share, error in ((1500, 0.004, 0.0025), (100, 0.01, 0.05), (1000, 0.01, 0.05), (400, 0.1, 0.01)):
        chance, most = 0.0, -1
        while (chance := chance + comb(known, most + 1) * share ** (most + 1) * (1 - share) ** (known - most - 1)) <= error:
            most += 1
        assert spark.range(1).select(most_rejections(F.lit(known), F.lit(share), F.lit(error))).first()[0] == most


def test_quality_of_odd_rows(odd_docs, no_docs, store):
    labels = store([(1, 1), (1, 0), (None, 1), (3, None), (99, 1)], "doc_id long, quality int")
    rows = judge_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and {r.n_words for r in rows if r.doc_id in (0, 1, 2)} == {0}
    assert drop_low_quality(odd_docs, labels).columns == odd_docs.columns
    assert drop_low_quality(no_docs, labels).count() == 0


def test_conversations(store):
    # made-up mail exchange: 3 answers 2, which answers 1; 4 also answers 1; 5 quotes an unknown message
    rows = [(1, "user", "Hello there.\nHow does it work?"),
            (2, "assistant", "Like this.\n\nOn Monday A wrote:\n> Hello there.\n> How does it work?"),
            (3, "user", "Thanks!\n\nOn Tuesday B wrote:\n> Like this.\n>\n> > HELLO there!\n> > How does it work?"),
            (4, None, "> How  does it work?\nNot at all."), (5, "user", "> Who knows\nNobody."), (6, "user", None), (None, "user", "> Like this.\nx"),
            (4, None, "> How  does it work?\nNot at all.")]
    found = build_conversations(store([(*r, "x") for r in rows], "message_id long, role string, text string, turn string"))
    assert sorted(((r.message_id or 0, r.conversation_id, r.turn, r.parent_id, r.text) for r in found.collect()), key=str) == sorted([
        (1, 1, 0, None, "Hello there.\nHow does it work?"), (2, 1, 1, 1, "Like this."), (3, 1, 2, 2, "Thanks!"),
        (4, 1, 1, 1, "Not at all."), (4, 1, 1, 1, "Not at all."), (5, 5, 0, None, "Nobody."), (6, 6, 0, None, ""), (0, None, 0, None, "x")], key=str)
    assert build_conversations(store([], "message_id long, role string, text string")).count() == 0


def test_replies_are_linked_by_whole_passages(store):
    # made-up mail: a few stock phrases, so that most texts occur many times, each quoting one to three levels
    draw = random.Random(11)
    stacks, rows, expected = [], [], {}
    for i in range(400):
        parent = draw.randrange(i) if i and draw.random() < 0.9 else None
        quoted = stacks[parent][:draw.randint(1, 3)] if parent is not None else []
        own = "\n".join(draw.choices(["Yes.", "No.", "At noon?", "Fine, thanks.", f"Number {draw.randrange(40)}"], k=draw.randint(1, 3)))
        stacks.append([own, *quoted])
        marked = [f"{'>' * level} {line}" for level, text in enumerate(quoted, 1) for line in text.split("\n")]
        rows.append((i, "user", "\n".join([own, "Someone wrote:", *marked] if marked else [own])))
        plain = [["".join(sorted(t.split("\n"))) for t in s] for s in stacks]
        agree = [(max((d for d in range(1, len(quoted) + 1) if plain[i][1:d + 1] == plain[j][:d] and len(stacks[j]) >= d), default=0), j)
                 for j in range(i)]
        expected[i] = max(agree)[1] if agree and max(agree)[0] else None
    found = build_conversations(store(rows, "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == expected


def test_shared_notices_do_not_decide(store):
    # made-up mail: every message ends with the same long notice
    notice = "This message is confidential and only for the person it was sent to."
    rows = [(1, f"Are the figures ready?\n{notice}"), (2, f"Is lunch at noon?\nI can be there early.\n{notice}"), (3, f"The train is late.\n{notice}"),
            (4, f"Yes, it is.\n> Is lunch at noon?\n> {notice}\n{notice}"), (5, f"They are.\n> Are the figures ready?\n> {notice}")]
    found = build_conversations(store([(i, "user", t) for i, t in rows], "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: None, 4: 2, 5: 1}


@pytest.mark.parametrize("text", ["token=1&" * 100_000, "password: a&" * 50_000, "key='" * 100_000, "token=" + ")" * 400_000,
                                  "a@b.de password=x1 " * 40_000, "key = 1.2.3.4 " * 50_000])
def test_long_parameter_lists_take_seconds(text):
    start = time.monotonic()
    all_spans(text, [1.0] * 12)
    assert time.monotonic() - start < 30
