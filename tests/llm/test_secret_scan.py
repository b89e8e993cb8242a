import hashlib
import random
import re
from bisect import bisect_right

from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.queries import document_secrets
from fleetvitals.llm.secret_scan import SECRET_PATTERNS, STRONG_KINDS, find_secrets
from tests.comparison import assert_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents

# All credentials in this file are fake test data.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "Made/Up+Key0" * 3 + "Test"

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def strong_spans(text: str, group: int = 0) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_for_secrets(spark, texts, **options) -> list[list[tuple[str, str]]]:
    texts = list(texts)
    rows = (
        find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, texts[row.doc_id][start:end]) for kind, start, end in row.spans]
        for row in rows
    ]


def reference_spans(text: str, max_distance: int = 200) -> list[tuple]:
    """Return strong spans, plus weak spans with a nearby complementary match in the same scope, by brute force."""
    matches = [
        (rule, *match.span(1))
        for rule in SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]
    scope_starts = [start for rule, start, _ in matches if rule.kind == "scope"]
    strong = strong_spans(text, group=1)
    match_starts = {(kind, end): start for kind, start, end in strong_spans(text)}
    candidates = [
        (rule, start, end, bisect_right(scope_starts, start))
        for rule, start, end in matches
        if rule.kind != "scope" and end - start >= rule.min_length
        if not (rule.needs and any(span[1:] == (start, end) for span in strong))
    ]
    reported = [
        (rule.kind, start if rule.needs else match_starts[rule.kind, end], end)
        for rule, start, end, scope in candidates
        if not rule.needs
        or any(
            other_rule.role in rule.needs
            and other_scope == scope
            and max(start, other_start) - min(end, other_end) <= max_distance
            for other_rule, other_start, other_end, other_scope in candidates
        )
    ]
    return sorted(reported, key=lambda span: span[1])


def test_sample_corpus_and_random_credentials_match_brute_force(
    spark, sample_corpus, ask_corpus
):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    fragments = [
        "user=ann",
        "pwd=h4x!",
        "token=longenough",
        "host=db.example",
        "pg://bob:pw@db",
        ACCESS_ID,
        BARE_KEY,
    ]
    rng = random.Random(0)
    fillers = ["\n\n", "\n[next]\n", "😀" * 40, "é" * 90, "." * 180, "-" * 195]
    texts = [
        doc.text for doc in read_corpus(spark, sample_corpus, "documents").collect()
    ]
    texts += [" ".join(rng.choices(fragments + fillers, k=20)) for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        strong = strong_spans(text)
        counts = (
            sum(span[0] == kind for span in strong)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(strong).encode()).hexdigest(),
                format_spans(reference_spans(text)),
            )
        )
    assert_rows(
        ask_corpus(document_secrets, documents=documents(spark, enumerate(texts))),
        expected,
    )


def test_strong_spans_match_reference_on_random_text(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "secret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += [
        "ABCDEF",
        "0123456789abcdef",
        "0123456789abcde",
        "1234567",
        "user=",
        "://",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)] + [
        "token: secret: abcdefgh"
    ]
    rows = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    actual = [
        [tuple(span) for span in row.spans if span.kind in STRONG_KINDS] for row in rows
    ]
    assert actual == list(map(strong_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(STRONG_KINDS)


def test_assignment_span_covers_full_match_but_min_length_applies_to_value(
    spark, ask_corpus
):
    cases = [
        (f'😀 Token = "{"ab" * 16}"', 1, 0, 1, "assign:2:43,hex:11:43"),
        (f"my_apikey:{ACCESS_ID}", 1, 1, 0, "assign:3:30,access:10:30"),
        ("password = 1234567", 0, 0, 0, ""),
        ("secret=short passwd=12345678", 1, 0, 0, "assign:13:28"),
    ]
    actual = ask_corpus(
        document_secrets,
        documents=documents(spark, enumerate(case[0] for case in cases)),
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
    assert_rows(actual, expected)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{ACCESS_ID} {BARE_KEY}": [("access", ACCESS_ID), ("bare_key", BARE_KEY)],
        BARE_KEY: [],
        "pwd=h4x! and pass=w0rd": [],
        "user=ann at https://db.example": [],
        "Server=db.example;User Id=ann;Pwd=h4x!;": [
            ("host", "db.example"),
            ("login", "ann"),
            ("password", "h4x!"),
        ],
        "pg://ann:pw@db.example:54/x": [
            ("url_login", "ann"),
            ("url_password", "pw"),
            ("url_host", "db.example:54"),
        ],
        "login: ann\npassword: longenough": [
            ("login", "ann"),
            ("assign", "password: longenough"),
        ],
        "user=ann\n \npwd=h4x!": [],
        "[one]\nuser=ann\n[two]\npwd=h4x!\nuid=bob": [
            ("password", "h4x!"),
            ("login", "bob"),
        ],
    }
    assert scan_for_secrets(spark, cases) == list(cases.values())


def test_distance_limit_is_exact_regardless_of_grid_alignment(spark):
    orderings = [("user=ann", "pwd=h4x!", 4), ("pwd=h4x!", "user=ann", 5)]
    cases = [
        (padding, gap, *ordering)
        for padding in range(12)
        for gap in (10, 11)
        for ordering in orderings
    ]
    texts = [
        " " * padding + first + " " * (gap - prefix_length) + second
        for padding, gap, first, second, prefix_length in cases
    ]
    assert [len(spans) for spans in scan_for_secrets(spark, texts, reach=10)] == [
        2 * (case[1] == 10) for case in cases
    ]


def test_long_text_with_many_candidates(spark):
    (spans,) = scan_for_secrets(
        spark, [f"{LONG_TEXT} " + "user=ann pwd=h4x! " * 20_000]
    )
    assert spans == [("login", "ann"), ("password", "h4x!")] * 20_000


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    docs = documents(
        spark, [(1, "user=ann"), (1, "pwd=h4x!"), (None, ACCESS_ID), (None, ACCESS_ID)]
    )
    assert sorted(len(row.spans) for row in find_secrets(docs).collect()) == [
        0,
        0,
        1,
        1,
    ]


def test_edge_case_rows(odd_documents):
    assert_rows(
        find_secrets(odd_documents),
        [(doc_id, []) for doc_id, *_ in EDGE_CASE_DOCUMENTS],
    )


def test_empty_input(no_documents):
    assert find_secrets(no_documents).isEmpty()
