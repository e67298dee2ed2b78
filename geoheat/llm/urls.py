"""URL filter: host rules, then a weighted vocabulary.

One pass of an Aho-Corasick automaton counts the strict and soft terms in a
URL. One strict term blocks it, and so do several different soft ones. A term
counts only as a whole word: no letter or digit may touch it.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


# (verdict, host, path)
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Terms that block a URL alone, by category. Terms of several words are written as in URLs.
STRICT_TERMS = tuple("""
    porn porno porns pornos pornhub pornstar pornstars pornographic pornography xxx hentai milf milfs
    camgirl camgirls camsex sexcam sexcams livesex sexchat sextube sexshop gangbang gangbangs blowjob
    blowjobs handjob handjobs cumshot cumshots creampie bukkake bdsm upskirt escorts callgirl
    callgirls nudes nsfw fuck fucks fucking fucked pussy pussies dildo dildos x-rated
    adult-video adult-videos adult-movies adult-cams adult-chat adult-dating adult-toys adult-porn
    adult-sex adult-film adult-films adult-content

    casinos casino-bonus casino-online casino-games casino-slots casino-vip
    online-casino live-casino best-casino top-casino free-bets free-bet free-spins freespins
    sportsbook sportsbooks bookie bookies jackpots win-jackpot slot-machine slot-machines online-slots
    online-poker poker-online online-betting sports-betting betting-tips betting-odds bet365

    link-farm link-farms linkfarm link-exchange buy-links buy-backlinks
    buy-followers buy-likes get-rich-quick make-money-fast work-from-home-jobs free-iphone

    viagra cialis levitra kamagra cheap-pills cheap-meds diet-pills buy-pills online-pharmacy
    payday-loan payday-loans fast-cash quick-cash cheap-loans instant-loans replica-watches

    ads-tracker ads-tracking ad-track ad-tracker ad-tracking adserver adservers adserv
    ad-server ad-servers ads-server adclick adclicks ad-click clicktrack popunder popunders popads
    doubleclick adsrv banner-ads

    warez keygen keygens crackz serialz nulled cracked-software free-cracks
""".split())
# Terms that also have harmless uses, and block a URL together.
SOFT_TERMS = tuple("""
    adult adults sex sexy sexual erotic erotica nude nudity naked escort fetish lingerie webcam webcams
    swingers hookup hookups hot babes teens
    casino poker bet bets betting bettor gamble gambler gambling wager wagers jackpot roulette blackjack
    baccarat slots lottery lotto bingo odds
    spam spammer spammers spamming backlinks clickbait giveaway giveaways
    ads adverts advertising popup popups banner banners affiliate affiliates track tracker tracking clicks sponsored
    pill pills pharmacy meds loan loans payday replica replicas
    torrent torrents crack cracks cracked serials pirated
    free cheap cheapest discount bonus win wins winner winners winning
""".split())
SOFT_LIMIT = 2


def host(url: Column | str) -> Column:
    """Host of a URL with A to Z in lower case; empty if NULL or without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column | str) -> Column:
    """Path of a URL, without query and fragment; empty as for ``host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest rule that fits (``rule`` as host and path) or NULL.

    The rules become part of the query, so this is for lists kept by hand.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@functools.cache
def _automaton(terms: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def terms_in(text: str | None, terms: tuple[str, ...]) -> list[str]:
    """Different terms that stand in a text as whole words, case aside, in order."""
    if not text or not terms:
        return []
    text = text.lower()
    found = set()
    for end, term in _automaton(terms).iter(text):
        before, after = end - len(term), end + 1
        if ((before < 0 or not text[before].isalnum())
                and (after == len(text) or not text[after].isalnum())):
            found.add(term)
    return sorted(found)


def vocabulary_terms(url: Column | str, terms: tuple[str, ...]) -> Column:
    """Array of the different terms in a URL; empty for NULL."""
    terms = tuple(term.lower() for term in terms)

    @F.pandas_udf("array<string>")
    def found(urls: pd.Series) -> pd.Series:
        return pd.Series([terms_in(u, terms) for u in urls], dtype=object)

    return found(url)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Verdict on the url of each row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (NULL if none fits), verdict (allow or block:
    the longest fitting rule's, else the vocabulary's) and the terms found. A NULL
    URL has no host and no terms, and is allowed.
    """
    parts = pages.select("page_id", host("url").alias("host"), path("url").alias("path"),
                         vocabulary_terms("url", strict + soft).alias("terms"))
    hits = [F.size(F.array_intersect("terms", F.lit([t.lower() for t in kind])
                                     .cast("array<string>"))) for kind in (strict, soft)]
    own = F.when((hits[0] > 0) | (hits[1] >= soft_limit), "block").otherwise("allow")
    return (parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", own).alias("verdict"), "terms"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
