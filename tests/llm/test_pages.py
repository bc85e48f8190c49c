"""Page text, addresses and web archives."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
import time

import pytest

from partweave.llm.page_layouts import practice_page
from partweave.llm.page_text import PageReader, extract_main_text, main_texts, train_trees
from partweave.llm.url_rules import SOFT_HITS, SOFT_TERMS, STRICT_TERMS, judge_addresses, term_hits
from partweave.llm.web_archive import archive_report, assemble_captures, read_archives, write_archives

#: Pages made up for the tests: empty, broken, and with text that looks like an archive record.
ODD_PAGES = [(1, "http://a.net/x", None), (2, None, ""), (3, "no address", "<p>unclosed <b>text"), (None, "http://b", "x"),
             (None, "http://b", "x"), (5, "u\r\nWARC-Type: request", "WARC/1.1\r\n\r\nq\r\n\r\n"),
             (7, "http://é", "WARC/1.1\r\n\r\nq\r\n\r\n"), (8, "http://c", "ü" * 90_000)]


@pytest.fixture()
def odd_pages(store):
    return store([(*p, "x", 1) for p in ODD_PAGES], "page_id long, url string, html string, text string, host int")


@pytest.fixture()
def no_pages(store):
    return store([], "page_id long, url string, html string")


@pytest.fixture(scope="module")
def trees(spark):
    return train_trees(spark)


def test_held_out_accuracy(trees):
    lost = added = total = 0
    for seed in range(500_000, 500_150):
        html = practice_page(seed)
        page = PageReader().read(html)
        wanted = {w for at, _, text in page.texts if page.nodes[at][9] for w in text.split()}
        other = {w for at, _, text in page.texts if not page.nodes[at][9] for w in text.split()} - wanted
        found = set(main_texts([html], trees)[0].split())
        lost, added, total = lost + len(wanted - found), added + len(found & other), total + len(wanted)
    assert lost < 0.02 * total and added < 0.02 * total


def test_surroundings_go_and_blocks_stay(trees):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
      <div class=cookie-notice>We use cookies.</div><article><h1>A  title</h1><p>First &amp; long paragraph, with
      <a href=x>a link</a> and more text, so that it reads well.</p><script>var x = "</p>";</script><p>Short.</p></article>
      <div id=comments><p>Nice one!</p></div><footer>&copy; someone</footer></body></html>"""
    assert main_texts([html], trees) == [
        "A title\nFirst & long paragraph, with a link and more text, so that it reads well.\nShort."]


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>",
                                   "<head><noscript><style>p{}</style><body>", "<head><title>T</title></head><body>"])
def test_a_head_may_stay_open(trees, start):
    text = "A paragraph that is long enough, with commas, and that reads well."
    assert main_texts([f"<html>{start}<article><h1>Name</h1><p>{text}</p><p>{text}</p></article>"], trees) == [f"Name\n{text}\n{text}"]
    assert "".join(t for _, _, t in PageReader().read("<head><title>T</title>Bare text").texts) == "Bare text"


def test_formulas_stay_in_their_sentence(trees):
    html = """<article><h1>Energy</h1><p>It is known, since long ago, that <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow>
      <annotation encoding="application/x-tex">E=m</annotation></semantics></math> holds, and that it is used widely.</p></article>"""
    assert main_texts([html], trees) == ["Energy\nIt is known, since long ago, that E=m holds, and that it is used widely."]


def test_closed_drawings_hide_nothing():
    read = lambda html: "".join(t for _, _, t in PageReader().read(html).texts)
    assert read("<p>one <svg class=i/> two <svg><path d='M0'/><text>no</text></svg> three</p>") == "one  two  three"
    assert read("<p>a<math/>b<math><mspace/><mi>x</mi></math></p>") == "abx"


@pytest.mark.parametrize("html", ["<h1>" * 50_000, "<p><div>" + "<i>" * 50_000 + "<h2>" * 50_000, "<li><b>" * 50_000, "<td>x" * 50_000])
def test_deep_nesting_takes_seconds(html):
    start = time.monotonic()
    PageReader().read(html)
    assert time.monotonic() - start < 15


def test_odd_pages(odd_pages, no_pages, trees):
    rows = extract_main_text(odd_pages, trees).collect()
    assert len(rows) == len(ODD_PAGES) and all(r.n_chars == len(r.text) for r in rows)
    assert {r.page_id: r.text for r in rows}[1] == "" and {r.page_id: r.text for r in rows}[3] == "unclosed text"
    assert extract_main_text(no_pages, trees).count() == 0


def test_address_rules(store, odd_pages, no_pages):
    urls = ["http://WWW.Example.NET/en/a?b", "https://example.net/de/", "http://net", "http://net/", "http://subnet/", "http://x.org/fr/#a",
            "ftp://example.com/de/x://y", "http://example.com/de", "http://site.com/porn-a", "http://essex.com/bet/casino/poker?x", None, "x/y"]
    rows = judge_addresses(store([*enumerate(urls)], "page_id long, url string"), ["net/", "example.com/de/"],
                           ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", None, "net/", None, "org/fr/", "example.com/de/", *[None] * 5]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "block", "allow", "block", "block", "allow", "allow"]
    assert (rows[0].host, rows[0].path, rows[2].path, rows[-1].host) == ("www.example.net", "/en/a", "", "")
    assert judge_addresses(odd_pages, [], []).count() == len(ODD_PAGES) and judge_addresses(no_pages, [], []).count() == 0


def test_terms_need_free_ends():
    assert term_hits("http://essex.com/Sex%20cam/xxx-x?a=SEX1", STRICT_TERMS, SOFT_TERMS) == (1, 1)


#: Addresses labelled by hand for the tests; most are made up.
UNWANTED = """m.casino-win.example.com/en/4033.html free-bets.example.com/en/5462 www.cheap-pills.example.com/de/6652 pornhub.com
 www.youporn.com/watch/1 xvideos.com/tags best-casinos.example/bonus onlinecasino.example/de bet365.com/sports hot-girls.example/nude
 buy-viagra.example/order payday-loans.example/apply free-slots.example/jackpot a.example/adult-dating torrents.example/photoshop-crack
 sexy-webcams.example poker-bets.example escorts.example/erotic replica-watches.example/cheap livesex.example/room megasexcams.example
 spam-farm.example.com/en/1 adult-x.example.net/es/2
kredite-kostenlos.example/de apuestas.example/gratis/ruleta pilules-viagra.example/fr cdn.example/ads-tracker/7 rencontres.example/adultes""".split()
ORDINARY = """www.essex.ac.uk/study sussex.example/girls-school middlesex.example/loans-library alphabet.example/bets-and-odds-explained
 news.example/2024/poker-champion shop.example/cheap-flights shop.example/hot-deals/free-shipping bank.example/student-loans
 health.example/sex-education college.example/adult-education linux.example/download/torrent ford.example/escort-1998
 pornic.example/tourisme casinoeats.example bethesda.example/games/free scrapbook.example/babe-ruth time.example/slot-booking
 cracker.example/recipes hotel.example/free-cancellation analysis.example/loan-rates therapist.example/dating-advice
 docs.example/webcam-driver pharmacy.example/pill-box college.example/free-adult-courses
orchard.example/farm-track school.example/girls/track-and-field ads.example/tracking-parcels mail.example/help/spam kredit-rechner.example/haus agence.example/rencontre-des-lecteurs
museo.example/gratis/entrada post.example/tracking/123 wetter.example/heute example.org/ad-hoc/notes""".split()


def test_labelled_addresses():
    blocked = lambda url: (hits := term_hits(f"http://{url}", STRICT_TERMS, SOFT_TERMS))[0] > 0 or hits[1] >= SOFT_HITS
    assert [u for u in UNWANTED if not blocked(u)] == [
        "megasexcams.example", "adult-x.example.net/es/2"]
    assert [u for u in ORDINARY if blocked(u)] == ["college.example/free-adult-courses"]


def test_forms_of_a_term_count_once():
    assert term_hits("http://a.net/bet/bets/betting", STRICT_TERMS, SOFT_TERMS) == (0, 1)


def new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="partweave-llm-"), "archives")


def test_archives_round_trip(spark, odd_pages, no_pages):
    folder = new_folder()
    rows = archive_report(odd_pages, folder).collect()
    payloads = {i: (html or "").encode() for i, _, html in ODD_PAGES}
    assert len(rows) == len(ODD_PAGES)
    for r in rows:
        assert r.payload_bytes == len(payloads[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payloads[r.page_id]).digest()).decode()
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {2: 1, 7: 5}
    captures = assemble_captures(read_archives(spark, folder)).collect()
    assert all(c.request and len(c.others) >= 1 for c in captures)
    assert {bytes(c.capture.payload) for c in captures if c.capture.type == "response"} == set(payloads.values())
    assert archive_report(no_pages, new_folder()).count() == 0


def test_pages_that_share_an_id_stay_apart(spark, store):
    pages = store([(None if i % 2 else 7, f"http://a.net/{i}", f"page {i}") for i in range(60)], "page_id long, url string, html string")
    folder = new_folder()
    write_archives(pages, folder)
    captures = assemble_captures(read_archives(spark, folder)).limit(1000).collect()
    assert len({c.capture_id for c in captures}) == len(captures) == 60
    assert all(c.request.target_uri == c.capture.target_uri and len(c.others) == 1 for c in captures)


def test_small_payloads_are_written_again(odd_pages):
    folder = new_folder()
    write_archives(odd_pages, folder, least_bytes=100)
    kinds = read_archives(odd_pages.sparkSession, folder, payloads=False).groupBy("type").count().collect()
    assert {r.type: r["count"] for r in kinds} == {t: len(ODD_PAGES) for t in ("request", "response", "metadata")}
