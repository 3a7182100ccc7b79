"""URL filter: explicit host-and-path rules first, a logistic regression on character n-grams for all other URLs."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.texts import table, text_column

FEATURES = 2**16
LENGTHS = (3, 4)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: (rule, verdict): a host with its subdomains, then the start of the path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Labelled addresses (host and path) of kinds of sites that corpora leave out, and of ordinary ones.
UNWANTED = """
    online-casino.net/slots  casino-royal.com/bonus  www.best-casino.org/en/12  play-poker.com/table/3  poker-win.net/
    sports-bets.com/odds  free-betting.net/tips  m.bets-today.com/live.html  lottery-win.org/jackpot  big-win.com/free-spins
    cheap-viagra.com/order  buy-pills.net/en/77  pills-online.org/shop  cheap-meds.com/de/5  diet-pills.com/fr/910.html
    adult-videos.com/watch  www.adult-chat.net/en/4  xxx-movies.com/hd  sexy-girls.net/gallery  x-cams.com/live
    ads-server.net/click  ad-tracker.com/pixel.gif  track-clicks.net/r  adserver.com/banner/3  m.track-ads.org/en/8
    spam-blog.net/post/1  seo-spam.com/links  link-farm.net/page/2  content-farm.org/en/31  backlinks-farm.com/es/6
    free-followers.com/get  payday-loans.net/apply  free-gift-cards.com/claim  cheap-watches.net/replica  warez-crack.com/keygen
""".split()
ORDINARY = """
    www.city-library.com/catalogue  news.daily-post.com/en/2041  university.net/courses/12  blog.gardening.net/2021/roses.html
    museum.com/de/ausstellung  www.weather.com/forecast  docs.python.org/3/tutorial  en.encyclopedia.net/wiki/Winter
    m.train-times.com/en/318  recipes.net/fr/tarte.html  shop.books.com/item/5512  www.hospital.com/en/4033/
    forum.cycling.net/en/981  school.net/es/7731  blog.travel-notes.com/fr/404.html  www.parliament.gov/bills/77
    science-journal.com/en/6650  music-school.net/lessons  www.farmers-market.com/stalls  hotel-alpen.com/de/zimmer
    m.chess.net/en/10  theatre.com/en/9  photos.net/album/81  www.bank.com/branches  history.org/fr/2210  maps.net/de/5104.html
    research.edu/papers/1999  blog.astronomy.com/en/3302.html  www.football.net/results  cinema.com/es/1288  m.radio.net/fr/63
    www.thesaurus.com/browse/thing  translation.net/en/4470  the-history.com/de/1207  winter-sports.com/en/815  station.com/fr/96
""".split()


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, in small letters; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty if the URL has no ://."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def features(address: str) -> np.ndarray:
    """Hashed character n-grams of host and path, kept apart by a prefix."""
    host, slash, path = address.partition("/")
    grams = {f"{part}{text[i : i + n]}" for part, text in (("h", f".{host}."), ("p", slash + path)) for n in LENGTHS for i in range(max(len(text) - n + 1, 0))}
    return np.array([zlib.crc32(g.encode("utf-8", "surrogatepass")) % FEATURES for g in grams] or [0], np.int64)


@dataclass(frozen=True)
class UrlFilter:
    """Rules by host, longest first, and the weights that judge URLs without a rule."""

    rules: dict[str, list[tuple[str, str, str]]]
    weights: np.ndarray

    def rule(self, address: str) -> tuple[str | None, str | None]:
        """The longest rule that fits host + path, and its verdict."""
        host, slash, path = address.partition("/")
        labels, best = host.split("."), (None, None)
        for i in range(len(labels)):
            for start, name, verdict in self.rules.get(".".join(labels[i:]), ()):
                if (slash + path).startswith(start) and len(name) > len(best[0] or ""):
                    best = (name, verdict)
        return best

    def judge(self, addresses: list[str | None]) -> pa.Array:
        found = [self.rule(a or "") for a in addresses]
        scores = [float(1 / (1 + np.exp(-self.margin(features(a or ""))))) for a in addresses]
        verdicts = [v or ("block" if s > 0.5 else "allow") for (_, v), s in zip(found, scores)]
        columns = [pa.array([r for r, _ in found], pa.string()), pa.array(verdicts, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict", "score"])

    def margin(self, found: np.ndarray) -> float:
        return float(np.clip(self.weights[found].sum() / np.sqrt(len(found)), -30, 30))

    def column(self, host: Column, path: Column) -> Column:
        """Struct of rule, verdict and the regression's score for blocking."""
        return text_column(lambda: self.judge, "rule string, verdict string, score double")(F.concat(host, path))


def with_rules(rules: Sequence[tuple[str, str]]) -> UrlFilter:
    """A filter of rules alone; it allows every URL that no rule fits."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for name, verdict in rules:
        host, slash, path = name.partition("/")
        by_host.setdefault(host, []).append((slash + path, name, verdict))
    return UrlFilter(by_host, np.zeros(FEATURES))


def learn_urls(addresses: Sequence[str], blocked: Sequence[bool], rules: Sequence[tuple[str, str]], epochs: int = 30, rate: float = 0.5) -> UrlFilter:
    """Logistic regression by stochastic gradient steps over a small labelled table of host + path."""
    model = with_rules(rules)
    found = [features(a) for a in addresses]
    rng = np.random.default_rng(3)
    for epoch in range(epochs if len(set(blocked)) == 2 else 0):
        for i in rng.permutation(len(found)):
            error = 1 / (1 + np.exp(-model.margin(found[i]))) - blocked[i]
            model.weights[found[i]] -= rate / (1 + epoch) * error / np.sqrt(len(found[i]))
    return model


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page: page_id, host, path, rule, verdict, score.

    The rules decide where one fits; the regression, trained on the labelled addresses above, judges all other URLs.
    A null URL, or one without ://, has an empty host and path and gets the regression's verdict too.
    """
    model = learn_urls([*UNWANTED, *ORDINARY], [True] * len(UNWANTED) + [False] * len(ORDINARY), RULES)
    pages = table(spark, data_dir, "pages").select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = pages.withColumn("found", model.column(F.col("host"), F.col("path")))
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict", "found.score")
