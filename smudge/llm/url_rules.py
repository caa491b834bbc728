"""URL filter: allow and block rules for sites, and block patterns for all other URLs.

Every rule is a regular expression with an index token: the literal token (a run of letters and digits with other
characters on both sides) that occurs least often in the URLs to judge. A URL's tokens fetch the rules indexed under
them, and only those run their expressions, so thousands of rules cost a URL a few look-ups.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.session import read_table

TOKEN = "[0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose host and path match ``expression``; ``tokens`` occur whole in all of them.

    ``name`` is what results show of a site rule; patterns have none.
    """

    verdict: str
    expression: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.org/en/1``: this host and its subdomains, with paths that begin as given."""
    host, slash, path = site.partition("/")
    host = host.lower()
    # The path may go on behind its last token, so that one is complete only if another character follows it.
    whole = [m[0] for m in re.finditer(TOKEN, site) if m.end() < len(site) or not slash]
    tokens = tuple(dict.fromkeys(t.lower() if i < len(re.findall(TOKEN, host)) else t for i, t in enumerate(whole)))
    return Rule(verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, site)


def host_word(word: str) -> Rule:
    """A block pattern: ``word`` as a whole label, or part of a label between hyphens, of the host."""
    return Rule("block", rf"^(?:[^/]*[.\-])?{re.escape(word)}(?=[.\-:/]|$)", tuple(re.findall(TOKEN, word)))


#: Words in host names that mark gambling, adult and spam sites.
BLOCKED_HOST_WORDS = ("adult", "bet", "casino", "escort", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")

#: Site rules of the crawl: whole domains to keep, and sections of them to leave out.
CRAWL_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)


class RuleIndex:
    """Finds a URL's rules by token; ``seen`` tells how often each token occurs in the URLs to judge."""

    def __init__(self, rules: Sequence[Rule], seen: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, re.Pattern, Rule]]] = defaultdict(list)
        self.always = []
        for rule in rules:
            entry = (len(rule.name or ""), re.compile(rule.expression, re.DOTALL), rule)
            if rule.tokens:
                self.by_token[min(rule.tokens, key=lambda t: (seen.get(t, 0), -len(t), t))].append(entry)
            else:
                self.always.append(entry)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The name of the longest site rule that fits, if any, and the verdict: a pattern's, or allow, without one."""
        url, best = host + path, (-1, None)
        candidates = [e for t in set(re.findall(TOKEN, url)) & self.by_token.keys() for e in self.by_token[t]]
        for size, expression, rule in [*candidates, *self.always]:
            if size > best[0] and expression.search(url):
                best = (size, rule)
        return (best[1].name, best[1].verdict) if best[1] else (None, "allow")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """key, host, path, rule (null if no site rule fits) and verdict (allow or block) of every row's URL.

    The host is what stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; the
    path follows up to ``?``, ``#`` or the end. A null URL, or one without ``://``, has neither and is allowed. The
    longest fitting site rule decides, then the patterns. Of equally long rules the first decides. Repeated rows give
    repeated results. ``rules`` are sent to all tasks, about 1 KB each.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host = F.translate(F.coalesce(rest[0], F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select(F.col(key).alias(key), host.alias("host"), F.coalesce(rest[1], F.lit("")).alias("path"))

    literal = sorted({t for r in rules for t in r.tokens})
    tokens = parsed.select(F.explode(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN})"))).alias("token"))
    seen = {r[0]: r[1] for r in tokens.where(F.col("token").isin(literal)).groupBy("token").count().collect()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, seen)
        for batch in batches:
            found = [index.judge(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            new = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [key, "host", "path", "rule", "verdict"])

    kind = parsed.schema[0].dataType.simpleString()
    return parsed.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL under the crawl's rules."""
    rules = [*CRAWL_RULES, *map(host_word, BLOCKED_HOST_WORDS)]
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
