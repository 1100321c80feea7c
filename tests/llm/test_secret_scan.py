"""Tests for secret scanning. All passwords, tokens and keys in this file are fake."""

import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_same_rows

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def found(text):
    return [
        (span.kind, text[span.start : span.end]) for span in find_secrets(text, 0.5)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (
            f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[:-1]}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ("API_KEY':'abcdef' passwd=abcde", [("assign", "abcdef")]),
        ("to\N{KELVIN SIGN}en abcdef", []),
        ('db_pass = "p@ss w0rd!"', [("literal", "p@ss w0rd!")]),
        ('{"privateKey": "Zx9$kq2!Lm"}', [("literal", "Zx9$kq2!Lm")]),
        ("db:\n  pwd: h7#Kq9zz\n", [("literal", "h7#Kq9zz")]),
        ("<ApiKey>n0t!areal1</ApiKey>", [("literal", "n0t!areal1")]),
        ('signing_key: str = "k3y!k3y!"', [("literal", "k3y!k3y!")]),
        ("config['passphrase'] => 'open 5esame'", [("literal", "open 5esame")]),
        ('link = connect(host="db", pwd="n0t!real")', [("literal", "n0t!real")]),
        ('Note: pwd="n0t!real"', [("literal", "n0t!real")]),
        ('url = "Server=db;Pwd=n0t!Real9;"', [("literal", "n0t!Real9")]),
        ('private_key = """\nAb1\nCd2+\n"""', [("literal", "\nAb1\nCd2+\n")]),
        ('password = "abcdef!1"', [("assign", "abcdef"), ("literal", "abcdef!1")]),
        ('a = "n0t!real"\nb := a\nself.pwd = b', [("constant", "n0t!real")]),
        (
            'a = "n0t"; b = "!re"; pwd = a + b + "al"',
            [("constant", "n0t"), ("constant", "!re"), ("literal", "al")],
        ),
        ('A=n0t!real\nexport DB_PASS="${A}"', [("constant", "n0t!real")]),
        (
            'a = "n0t!real"\nauthorization = f"Bearer {a}"',
            [("constant", "n0t!real"), ("literal", "Bearer ")],
        ),
        (
            'a = "n0t"\na += "!real"\npwd = a',
            [("constant", "n0t"), ("constant", "!real")],
        ),
        ('a = "f1rst!one"\na = "s3cond!one"\npwd = a', [("constant", "s3cond!one")]),
        ('pwd = os.getenv("DB_PASSWORD", "n0t!real")', [("literal", "n0t!real")]),
        ('settings.setProperty("db.password", "n0t!real")', [("literal", "n0t!real")]),
        ('a = "n0t!real"; link.setPassword(a)', [("constant", "n0t!real")]),
        ('#define API_SECRET "n0t!real"', [("literal", "n0t!real")]),
        ('char pwd[16] = "n0t!real";', [("literal", "n0t!real")]),
        ("ENV A n0t!real\nENV DB_PASS=$A", [("constant", "n0t!real")]),
        ('env:\n- name: DB_PASSWORD\n  value: "n0t!real"', [("literal", "n0t!real")]),
        ('[{"Name": "password", "Value": "n0t!real"}]', [("literal", "n0t!real")]),
        ('<add key="DbPassword" value="n0t!real"/>', [("literal", "n0t!real")]),
        (
            "<name>store.secret.key</name>\n<value>n0t!real</value>",
            [("literal", "n0t!real")],
        ),
        (
            "private_key: |\n  N0tReal\n  atAll+1\nport: 1",
            [("literal", "N0tReal\n  atAll+1")],
        ),
        ('shared: &one "n0t!real"\npwd: *one', [("constant", "n0t!real")]),
        ("Authorization: Bearer n0tRealAtAll", [("literal", "n0tRealAtAll")]),
        (
            "DB_URL=postgres://app:n0t!real@db.example.org/main",
            [("literal", "n0t!real")],
        ),
    ],
)
def test_detects_secrets(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "n0t!real"',
        'pwd = input("Say it:")',
        'pwd = "${UNSET_NAME}"',
        'pwd = "<your password>"',
        'pwd == "n0t!real"',
        'password_file = "/etc/pass.txt"',
        'sort_key = "created_at"',
        'fields = ("password", "Remember_me2")',
        'pwd = os.getenv("DB_PASSWORD", None)',
        '- name: DB_HOST\n  value: "Main-db1.example.org"',
        'window.setTitle("Sign in, 2nd try!")',
        "postgres://app:${UNSET}@db/main postgres://user:password@host https://example.org:8080/a@b",
        "The secret: it is kept. Key: patience, at 10:30, see https://example.org/a?b=c",
        prose(1),
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert found(text) == []


def test_propagated_constant_reports_assignment_target():
    (span,) = find_secrets('a = "n0t!real"\nauth = a\ndb_password = a', 0.5)
    assert span.target == "db_password" and 0.5 < span.score <= 1


FRAGMENTS = [
    "token",
    "Secret",
    "api_key",
    "abc",
    HEX[:12],
    "AKIA",
    "MADEUP00",
    "<a>",
    "</a>",
    *"=: \"'\n+${}(\\éf",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_findings_match_reference_regexes(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *m.span(2))
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    expected += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    expected += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    spans = find_secrets(text, 0.5)
    assert [span[:3] for span in spans if span.kind in PATTERN_KINDS] == sorted(
        expected, key=lambda span: span[1]
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "unit",
    [
        "a = a + a\n",
        'a="',
        "a=",
        "a:",
        "g",
        "a: b ",
        "a=`",
        "<a>",
        "a=(",
        "a=b+",
        "a=1;",
    ],
)
def test_long_repetitive_texts_take_linear_time(unit):
    assert found('a = "n0t!real"\n' + unit * 50_000) == []


@pytest.mark.parametrize(
    ("frame", "unit"),
    [
        ('a = "{}"', "x1"),
        ("a = '{}'", "\\n"),
        ("a = {}", "xY"),
        ("a = {}!", "b+"),
        ("{}", "a = 1\n"),
    ],
)
def test_peak_memory_is_bounded_for_long_values_and_many_assignments(frame, unit):
    text = frame.format(unit * 20_000) + '\npwd = "n0t!real"'
    tracemalloc.start()
    try:
        findings, (_, peak_bytes) = found(text), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert findings == [("literal", "n0t!real")] and peak_bytes < 10 * len(text)


def test_redacts_secrets_and_handles_edge_case_rows(spark):
    secret_text = f'é token="{HEX}" and pwd = "n0t!real".'
    texts = [
        *EDGE_CASE_TEXTS,
        secret_text,
        secret_text,
        EDGE_CASE_TEXTS[-1] + FAKE_ACCESS_KEY,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 0]
    scanned_df = scan_secrets(
        add_conflicting_columns(documents(spark, texts, ids), "Secrets", "redacted"),
        mask="X",
    )
    assert scanned_df.columns == ["doc_id", "text", "odd.name", "secrets", "redacted"]
    expected = [(doc_id, 0, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (0, 1, EDGE_CASE_TEXTS[-1] + "X")
    ]
    expected += [(None, 3, 'é token="X" and pwd = "X".')] * 2
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "size(secrets)", "redacted"), expected
    )


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
