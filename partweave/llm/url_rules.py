"""Judge pages by their address: rules for hosts and paths, then a weighted vocabulary.

A rule such as ``example.net/en/`` covers its host, all subdomains, and paths that
start like its own; of the rules that fit, the longest decides. Addresses without a
rule are judged by the terms they hold. An Aho-Corasick automaton finds all terms in
one pass; a term counts where no letter touches it, so ``essex`` holds no ``sex``.
One strict term rejects an address, and so do two different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import unquote_plus

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from partweave.llm.workers import ship_package

#: Terms that mark an address as unwanted on their own: sites for adults, gambling, stolen software, forged papers,
#: servers of adverts and farms of linked spam.
#: Each entry lists the forms of one term. Names that hold a term inside a longer word are listed whole.
STRICT_TERMS = (
    "adserver adservers adtrack ad-track ads-track adtracker ad-tracker ads-tracker popunder popunders", "bdsm", "blowjob blowjobs", "camgirl camgirls", "casino casinos casinoonline onlinecasino onlinecasinos livecasino spielcasino",
    "creampie creampies", "cumshot cumshots", "deepthroat", "fakeid fakeids", "fetish fetisch", "gangbang", "hentai", "keygen keygens",
    "linkfarm linkfarms link-farm link-farms spamfarm spam-farm spam-farms", "milf milfs", "nulled", "onlyfans", "porn porno pornos porns freeporn gayporn pornhd pornhub pornographie pornografia pornsite "
    "pornsites pornstar pornstars porntube pornvideo pornvideos redporn youporn", "redtube xhamster xnxx xvideos",
    "sexcam sexcams sexchat sexkontakte sexshop sextreffen sextube sexvideo sexvideos freesex livesex",
    "spielautomat spielautomaten tragamonedas tragaperras", "sportsbook sportsbooks bet365 freebet freebets sportsbet sportwetten",
    "warez", "xrated", "xxx xxxvideo xxxvideos")
#: Terms that are harmless alone: adult themes, gambling, pills, loans and piracy.
#: Forms in other languages belong to the same term, and luring words are one term.
SOFT_TERMS = (
    "adult adults erwachsene adulte adultes adultos", "babe babes",
    "bet bets betting wette wetten apuesta apuestas", "bingo", "buy cheap free hot billig gratis gratuit gratuite gratuits kostenlos barato",
    "cialis", "crack cracked cracks", "dating rencontre rencontres", "erotic erotica erotik erotique erotico", "escort escorts",
    "girl girls", "jackpot jackpots", "kamagra", "loan loans kredit kredite prestamo prestamos",
    "naked nackt nackte desnuda desnudas", "nude nudes", "payday", "pill pills pillen pilule pilules pastilla pastillas",
    "poker", "replica replicas", "roulette ruleta", "sex sexe sexo sexy", "slot slots",
    "torrent torrents", "viagra", "webcam webcams")
#: Different soft terms that together reject an address.
SOFT_HITS = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (lower case) and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of a short list of ``host/path`` rules that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at, slash, below = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + below)
        found = F.when(fits, rule).otherwise(found)
    return found


@lru_cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for terms, weight in ((soft, 0), (strict, 1)):
        for forms in terms:
            for form in forms.split():
                finder.add_word(form, (form, forms, weight))
    finder.make_automaton()
    return finder


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand free of other letters in an address.

    The forms of a term, parted by spaces, count once.
    """
    text, found = unquote_plus(url).lower(), set()
    for end, (form, term, weight) in _automaton(strict, soft).iter(text):
        start = end - len(form) + 1
        if not (text[start - 1:start].isalpha() if start else False) and not text[end + 1:end + 2].isalpha():
            found.add((term, weight))
    hits = sum(weight for _, weight in found)
    return hits, len(found) - hits


def judge_addresses(pages: DataFrame, block: Sequence[str], allow: Sequence[str], id_col: str = "page_id",
                    url_col: str = "url", strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                    soft_hits: int = SOFT_HITS) -> DataFrame:
    """The id of every row, with its ``host``, ``path``, ``rule``, ``verdict`` and term counts.

    ``verdict`` is that of the longest rule that fits, else ``block`` for an address with a
    strict term or ``soft_hits`` different soft ones, else ``allow``. Null addresses and those
    without ``://`` have an empty host and path and fit no rule. Each row gives one row,
    null and repeated ids included; other columns are ignored. No shuffle.
    """
    strict, soft = tuple(strict), tuple(soft)
    ship_package(pages.sparkSession)

    @F.pandas_udf("strict_terms int, soft_terms int")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            yield pd.DataFrame([term_hits(u or "", strict, soft) for u in batch],
                               columns=["strict_terms", "soft_terms"]).astype("int32")

    host, path = host_and_path(F.col("url"))
    verdict = (F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
               .when((F.col("hits.strict_terms") > 0) | (F.col("hits.soft_terms") >= soft_hits), "block")
               .otherwise("allow"))
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast(StringType()).alias("url"))
            .withColumn("hits", hits("url")).withColumns({"host": host, "path": path})
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
            .select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "hits.*"))
