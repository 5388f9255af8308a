"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equity_engine.llm.queries import document_secrets
from equity_engine.llm.secret_scan import find_secrets, scan_secrets
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import make_documents, add_extra_columns

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_lexer_findings(text: str) -> list[tuple]:
    lexer_findings = (
        finding
        for finding in find_secrets(text)
        if finding.kind in ("literal", "constant")
    )
    return [
        (finding.kind, finding.name, text[finding.start : finding.end])
        for finding in lexer_findings
    ]


@pytest.mark.parametrize(
    ("statement", "name"),
    [
        ('db_pwd = "@"', "db_pwd"),
        ('private static final String DB_PASSWORD_2 = "@";', "DB_PASSWORD_2"),
        ("const clientSecret = `@`", "clientSecret"),
        ("password: Optional[str] = '@'", "password"),
        ('var signingKey string = "@"', "signingKey"),
        ('authToken := "@"', "authToken"),
        ("$config['access_key'] = '@';", "access_key"),
        ('{"user": "lee", "passphrase": "@"}', "passphrase"),
        (":credential => '@'", "credential"),
        ("db:\n  pwd: @\n  host: h", "pwd"),
        ("export SMTP_PASS=@", "SMTP_PASS"),
        ("run --db-password=@ --quiet", "db-password"),
        ("<user>lee</user><password>@</password>", "password"),
        ('#define WIFI_PASSWORD "@"', "WIFI_PASSWORD"),
        ('source.setPassword("@");', "setPassword"),
        ("define('DB_PASSWORD', '@');", "DB_PASSWORD"),
        ('props.put("db.password", "@");', "db.password"),
        ('os.getenv("API_TOKEN", "@")', "API_TOKEN"),
        ('<add key="SmtpPassword" value="@"/>', "SmtpPassword"),
        ("env:\n- name: DB_PASSWORD\n  value: @", "DB_PASSWORD"),
        ('url = "Server=h;Pwd=@;Port=1"', "Pwd"),
        ('𝄞 connect(user="é", passwd=("""@"""))', "passwd"),
    ],
)
def test_detects_hardcoded_secrets_across_syntaxes(statement, name):
    assert get_lexer_findings(statement.replace("@", "x9!made#Up7q")) == [
        ("literal", name, "x9!made#Up7q")
    ]


@pytest.mark.parametrize(
    "text",
    ["DB=postgres://lee:{}@db.invalid/x", 'open("redis://:{}@h")', "ftp://lee:{}@h/."],
)
def test_detects_password_in_url(spark, text):
    (row,) = scan_secrets(
        make_documents(spark, [text.format("x9!made-Up7q")])
    ).collect()
    assert [
        (finding.name, row.text[finding.start : finding.end])
        for finding in row.findings
    ] == [("password", "x9!made-Up7q")]


@pytest.mark.parametrize(
    "use",
    [
        "whole = left + right\ndb_pwd = whole",
        'db_pwd = f"{left}{right}"',
        "db_pwd=${left}$right",
        "db_pwd = left\ndb_pwd += right",
    ],
)
def test_detects_constants_propagated_to_sensitive_variables(use):
    text = f"left = 'x9!ma'\nright = 'de#Up7q'\nunused = 'k3!other#99'\n{use}"
    assert get_lexer_findings(text) == [
        ("constant", "db_pwd", "x9!ma"),
        ("constant", "db_pwd", "de#Up7q"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/app/x9.txt"',
        'bypass = "x9!made#Up7q"',
        'pwd = os.environ["PWD_2024"]',
        "pwd = read_it(source9)",
        "pwd = user_input",
        'if pwd == "x9!made#Up7q":',
        'pwd = "${VAULT_ENTRY_9}"',
        'pwd = "<your password>"',
        'pwd = "************"',
        'wrong_password = "Please try again, it was wrong."',
        "value = 'x9!made#Up7q'\nvalue = ask()\npwd = value",
        "The secret: nobody knows, and it's Lee's token.",
        "postgres://lee:${VAULT_ENTRY_9}@db.invalid https://site.invalid:8443/@lee ftp://user:password@host",
        'columns = ("password", "created_at_2024")',
        "- name: DB_PASSWORD\n  valueFrom: vault\n- name: REGION\n  value: north-west-42",
    ],
)
def test_lexer_ignores_benign_code_and_prose(text):
    assert get_lexer_findings(text) == []


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: \"'\n+<>/$({})\\é`",
                "ToKen",
                "api_key",
                "ſecret",
                "abcd",
                "pwd",
                HEX,
                ACCESS,
                "AKIA",
            ]
        )
    )
)
def test_pattern_findings_match_reference_regexes_in_any_context(parts):
    text = "".join(parts)
    findings = find_secrets(text)
    assert [
        span[:3] for span in findings if span.kind in ("assign", "access", "hex")
    ] == find_pattern_spans(text)
    assert all(
        0 <= span.start < span.end <= len(text) and 0.5 <= span.score <= 1
        for span in findings
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a = a + a\npwd = a\n",
        '\\"',
        "x=",
        "a.",
        "pwd=(",
        "<a>",
        "x=y[",
        "'a'+",
        "x=a+",
        "pwd=a9:",
        "x=a://b:c@",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets("a = 'x9!made#Up7q'\n" + unit * 30_000 + "(")
    assert time.process_time() - start_time < 5


def test_document_secrets_counts_and_hashes_spans_across_full_text(spark, folder):
    texts = [
        None,
        "",
        f'é token = "{HEX}"',
        "word " * 100_000 + ACCESS,
        "pwd = 'x9!made#Up7q'",
        "pwd = 'x9!made#Up7q'",
    ]
    add_extra_columns(make_documents(spark, texts), "findings").write.parquet(
        f"{folder}/documents.parquet"
    )
    pattern_spans = ["", "", "assign:2:43,hex:11:43", "access:500000:500020", "", ""]
    counts = [
        [spans.count(kind) for kind in ("assign", "access", "hex")]
        for spans in pattern_spans
    ]
    assert to_sorted_tuples(document_secrets(spark, folder)) == [
        (
            n,
            *counts[n],
            hashlib.sha256(spans.encode()).hexdigest(),
            spans if n < 4 else "literal:7:19",
        )
        for n, spans in enumerate(pattern_spans)
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []
