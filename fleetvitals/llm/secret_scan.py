"""Detect credentials in text, including those whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported.
A weak match, such as a short password or a user name, is reported only if a complementary match occurs nearby in
the same scope. That check is a range join over binned offsets, so runtime stays linear in text length even for a
text full of candidates. The scan emits only offsets; secret values are never shuffled or persisted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind, literal_array
from fleetvitals.llm.corpus import doc_id, text_or_empty
from fleetvitals.sources.storage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_BOUNDARY = "boundary"


class SecretPattern(NamedTuple):
    """A regex whose single capture group holds the value and ends where the match ends.

    A pattern is weak if it ``needs`` another role. The reported span is the value, or the full match if ``with_name``
    is set. Lengths and distances are always measured on values.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    with_name: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&]+)"""
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{1,5})?+)"
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CASE_KEY = f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?=.{{0,39}}[A-Z])(?=.{{0,39}}[a-z])(.{{40}})"
_PASSWORD_NAMES = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|(?:secret|access|account|api)_?key"
)
_LOGIN_NAMES = r"user(?:_?name|[_\x20]?id)?|uid|login|account_?name|(?:client|key)_?id"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        8,
        with_name=True,
    ),
    SecretPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{12,})"),
    SecretPattern("hex", SECRET, "([0-9a-f]{32,})"),
    SecretPattern(
        "password",
        SECRET,
        f"(?i)(?<![a-z])(?:{_PASSWORD_NAMES}){_ASSIGNMENT}{_VALUE}",
        4,
        (IDENTIFIER, ENDPOINT),
    ),
    SecretPattern(
        "url_password",
        SECRET,
        r"://[^\s/:@]*:([^\s/@]+)(?=@)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    SecretPattern("bare_key", SECRET, _MIXED_CASE_KEY, needs=(IDENTIFIER,)),
    SecretPattern(
        "login",
        IDENTIFIER,
        f"(?i)(?<![a-z])(?:{_LOGIN_NAMES}){_ASSIGNMENT}{_VALUE}",
        needs=(SECRET,),
    ),
    SecretPattern(
        "url_login", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]+@)", needs=(SECRET,)
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        f"(?i)(?<![a-z])(?:host(?:_?name)?|server|endpoint){_ASSIGNMENT}{_HOST}(?!://)",
        needs=(SECRET,),
    ),
    SecretPattern("url_host", ENDPOINT, rf"://(?:[^\s/@]+@)?{_HOST}", needs=(SECRET,)),
    # A blank line or a config section header starts a new scope.
    SecretPattern("scope", _BOUNDARY, r"(\n[\x20\t\r]*\n|\n(?=\[[^\]\n]+\]\r?\n))"),
)
STRONG_KINDS = tuple(
    spec.kind for spec in SECRET_PATTERNS if not spec.needs and spec.role != _BOUNDARY
)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Scan the full text of each (doc_id, text) row for credentials and return one (doc_id, spans) row for it.

    A span is (kind, start, end) in code points, with ``end`` exclusive. Spans are sorted by start, then by their order
    in ``SECRET_PATTERNS``. Matches of the same kind are leftmost and non-overlapping. Two matches are linked if they
    are at most ``reach`` code points apart. An assignment's span runs from its keyword to the end of its value. A weak
    span that coincides with the value of a strong match is dropped.

    Null and empty texts have no spans. Rows are scanned independently, even if their ids are null or duplicated.
    Empty input returns an empty result. Other columns are ignored.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), pattern_index)
            for pattern_index in range(len(SECRET_PATTERNS))
        )
    ).alias("matches")
    # Materialize the generated row ids so they stay stable downstream, even if tasks are retried.
    scanned = materialize(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches),
        "secret-matches",
    )
    candidates = materialize(_locate_candidates(scanned), "secret-candidates")
    confirmed = candidates.filter(~_is_weak()).unionByName(
        _confirm_weak_candidates(candidates, reach)
    )
    start = (F.col("start") - F.col("lead")).alias("start")
    spans = confirmed.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(start, "part", "end"))).alias("spans")
    )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            _get_pattern_field("kind", span.part).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    docs_with_spans = scanned.select("row", "doc_id").join(spans, "row", "left")
    return docs_with_spans.select(
        "doc_id",
        F.coalesce(F.transform("spans", to_output_span), F.array()).alias("spans"),
    )


def _extract_matches(text: Column, pattern_index: int) -> Column:
    """Return an array with one (part, turn, length, lead, advance) struct per match of the given pattern.

    ``part`` is the pattern index, ``turn`` the match index and ``length`` the length of the value. ``lead`` is the
    distance from the span start to the value start, and ``advance`` the distance from the end of the previous match
    to the end of this one.
    """
    pattern = SECRET_PATTERNS[pattern_index].pattern

    def to_match_struct(match: Column, match_index: Column) -> Column:
        length = F.length(match.span).alias("length")
        advance = F.length(match.gap) + F.length(match.whole)
        lead = (
            F.length(match.whole) - length
            if SECRET_PATTERNS[pattern_index].with_name
            else F.lit(0)
        ).alias("lead")
        return F.struct(
            F.lit(pattern_index).alias("part"),
            match_index.alias("turn"),
            length,
            lead,
            advance.alias("advance"),
        )

    def build_match_structs(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        full_matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        matches = F.arrays_zip(gaps, full_matches, values).cast(
            "array<struct<gap: string, whole: string, span: string>>"
        )
        return F.when(
            F.size(values) > 0, F.transform(matches, to_match_struct)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 1), build_match_structs)


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return candidates as (row, scope, part, start, end, lead), where ``start`` and ``end`` are the value's offsets.

    Each window partition is limited to a single text.
    """
    is_boundary = _get_pattern_field("role") == _BOUNDARY
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("row", "part").orderBy("turn")),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("length") >= _get_pattern_field("min_length"))
        .withColumn(
            "scope",
            F.count_if(is_boundary).over(Window.partitionBy("row").orderBy("start")),
        )
        .withColumn(
            "is_known",
            F.bool_or(~_is_weak()).over(Window.partitionBy("row", "start", "end")),
        )
        .filter(~is_boundary & ~(_is_weak() & F.col("is_known")))
        .select("row", "scope", "part", "start", "end", "lead")
    )


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak candidates that have a required role within ``reach``, repeated for each bin where they match."""

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / (reach + 1)), F.floor(upper / (reach + 1)))
        )

    weak = candidates.withColumn(
        "role", F.explode(_get_pattern_field("needs"))
    ).withColumn("cell", explode_bins(reach))
    partners = candidates.withColumn("role", _get_pattern_field("role")).withColumn(
        "cell", explode_bins(0)
    )
    join_conditions = [
        F.col(f"weak.{key}") == F.col(f"partner.{key}")
        for key in ("row", "scope", "role", "cell")
    ]
    gap = F.greatest("weak.start", "partner.start") - F.least("weak.end", "partner.end")
    confirmed = weak.alias("weak").join(
        partners.alias("partner"), [*join_conditions, gap <= reach], "left_semi"
    )
    return confirmed.select(candidates.columns)


def _get_pattern_field(field: str, pattern_index: Column | None = None) -> Column:
    """Look up a field of the pattern at ``pattern_index``, which defaults to the ``part`` column."""
    sql_type = {"min_length": "int", "needs": "array<string>"}.get(field, "string")
    values = literal_array([getattr(spec, field) for spec in SECRET_PATTERNS], sql_type)
    return F.get(values, F.col("part") if pattern_index is None else pattern_index)


def _is_weak() -> Column:
    return F.size(_get_pattern_field("needs")) > 0
