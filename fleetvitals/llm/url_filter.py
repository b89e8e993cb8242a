"""Allow or block pages by URL, applying site rules first and then a weighted term blocklist."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetvitals.functions.text import ascii_lower
from fleetvitals.llm.tasks import prepare_workers

_TERM_MATCH_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "weight": pa.float64(),
    }
)


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on a lowercase host and all its subdomains."""

    host: str
    path: str
    allow: bool


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms that block a URL: any strict term, or two or more soft terms whose total weight reaches ``limit``.

    ``spellings`` maps variants, such as plurals, to their canonical term.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    limit: float = 2.0
    spellings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := set(self.spellings.values()).difference(self.strict, self.soft):
            raise ValueError(
                f"There are spellings of {sorted(unknown)}, which are not terms."
            )


# Terms used by adult, gambling, drug-selling and piracy sites. Soft terms also have legitimate uses, especially low-weight ones.
SPAM_AND_ADULT_BLOCKLIST = TermBlocklist(
    strict=frozenset(
        {
            "camgirl",
            "cialis",
            "hentai",
            "keygen",
            "levitra",
            "porn",
            "viagra",
            "warez",
            "xxx",
        }
    ),
    soft={
        **dict.fromkeys(
            [
                "casino",
                "erotic",
                "escort",
                "jackpot",
                "nude",
                "payday",
                "pills",
                "poker",
            ],
            1.5,
        ),
        **dict.fromkeys(["roulette", "sexy", "slots", "torrent"], 1.5),
        **dict.fromkeys(
            [
                "adult",
                "bet",
                "bonus",
                "cams",
                "crack",
                "dating",
                "loan",
                "lottery",
                "pharmacy",
            ],
            1.0,
        ),
        **dict.fromkeys(["replica", "sex", "spins", "webcam"], 1.0),
        **dict.fromkeys(
            [
                "buy",
                "cash",
                "cheap",
                "discount",
                "free",
                "girls",
                "hot",
                "online",
                "win",
            ],
            0.5,
        ),
    },
    spellings={
        **{
            f"{term}s": term
            for term in ["bet", "camgirl", "casino", "escort", "loan", "nude"]
        },
        "betting": "bet",
        "porno": "porn",
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = SPAM_AND_ADULT_BLOCKLIST,
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, strict_terms and soft_terms.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    up to ``?`` or ``#``. Both are empty if the URL has no ``://``. The longest matching rule applies; ties prefer the
    longer host, then blocking. If no rule matches, the full URL is checked against ``vocabulary``, counting each term
    once. Null and empty URLs are allowed. Rows are classified independently, regardless of page_id. Empty input
    produces an empty result. Other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_TERM_MATCH_TYPE))
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(
            [*vocabulary.strict, *vocabulary.soft, *vocabulary.spellings]
        )
        for urls in batches:
            yield pa.array(
                [
                    _match_blocklist_terms(url, matcher, vocabulary)
                    for url in urls.to_pylist()
                ],
                _TERM_MATCH_TYPE,
            )

    prepare_workers(pages.sparkSession)
    url, url_pattern = (
        F.make_valid_utf8(F.coalesce("url", F.lit(""))),
        "://([^/?#]*)([^?#]*)",
    )
    parsed = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
        match_terms(url).alias("hits"),
    )
    hits = F.col("hits")
    is_blocklisted = (F.size(hits.strict_terms) > 0) | (
        (F.size(hits.soft_terms) > 1) & (hits.weight >= vocabulary.limit)
    )
    verdict = F.when(F.coalesce("site.allow", ~is_blocklisted), "allow").otherwise(
        "block"
    )
    return parsed.withColumn("site", _match_site_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "site.rule",
        verdict.alias("verdict"),
        "hits.strict_terms",
        "hits.soft_terms",
    )


class TermMatcher:
    """Matches multiple terms in a single pass over a text, using an Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def terms_in(self, text: str) -> set[str]:
        """Return terms bounded by non-letters, alone or concatenated: ``cheappills`` matches two and ``essex`` none."""
        if not len(self._automaton):
            return set()
        candidates, term_ends = [], set()
        for last_index, term in self._automaton.iter(text):
            start = last_index + 1 - len(term)
            if start in term_ends or not text[start - 1 : start].isalpha():
                candidates.append((start, last_index + 1, term))
                term_ends.add(last_index + 1)
        matches, term_starts = set(), set()
        for start, end, term in reversed(candidates):
            if end in term_starts or not text[end : end + 1].isalpha():
                matches.add(term)
                term_starts.add(start)
        return matches


def _match_blocklist_terms(
    url: str, matcher: TermMatcher, vocabulary: TermBlocklist
) -> tuple[list[str], list[str], float]:
    terms = {
        vocabulary.spellings.get(term, term)
        for term in matcher.terms_in(unquote(url).casefold())
    }
    soft_terms = sorted(terms - vocabulary.strict)
    return (
        sorted(terms & vocabulary.strict),
        soft_terms,
        sum(vocabulary.soft[term] for term in soft_terms),
    )


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.allow).alias("allow"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), -len(rule.host), rule.allow),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, allow: boolean>")
    )
