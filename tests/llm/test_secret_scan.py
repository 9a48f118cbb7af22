"""Test secret scanning. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256
from itertools import product

import pytest

from notevigil.llm import queries
from notevigil.llm.secret_scan import find_sensitive_literals, scan_secrets
from tests.llm.corpus import make_documents_df, prose

# Maps each input text to the exact (name, literal) findings expected.
SECRET_CASES = {
    '😀 db_password = "plum7tree"': [("db_password", "plum7tree")],
    "password: str = 'swordfish'  # default": [("password", "swordfish")],
    '{"user": "ann4", "clientSecret": "q\\"w-9z", "n": 1}': [
        ("clientSecret", 'q\\"w-9z')
    ],
    "db:\n  host: h1.local\n  passwd: plum7tree\n": [("passwd", "plum7tree")],
    "export PGPASSWORD=pl$um7 && psql": [("PGPASSWORD", "pl$um7")],
    "run --api-key=k3y-v4lue --verbose": [("api-key", "k3y-v4lue")],
    'apiKey := "k3y"+"v4lue"': [("apiKey", "k3y"), ("apiKey", "v4lue")],
    "$conf['auth_token'] = 'k3y-v4lue';": [("auth_token", "k3y-v4lue")],
    '#define WIFI_PASS "plum7tree"': [("WIFI_PASS", "plum7tree")],
    "ENV APP_SECRET plum7tree": [("APP_SECRET", "plum7tree")],
    "<db><password>plum7tree</password></db>": [("password", "plum7tree")],
    '<add key="SmtpPassword" value="plum7tree"/>': [("SmtpPassword", "plum7tree")],
    "- name: DB_PASSWORD\n  value: plum7tree": [("DB_PASSWORD", "plum7tree")],
    'source.setPassword("plum7tree");': [("Password", "plum7tree")],
    'dsn = "Server=h;Uid=ann;Pwd=plum7tree;"': [("Pwd", "plum7tree")],
    "url: https://h.test/?access_token=k3y-v4lue&x=1": [("access_token", "k3y-v4lue")],
    'link = connect(user="ann4", password="plum7tree")': [("password", "plum7tree")],
    'password = os.getenv("PW", "plum7tree")': [("password", "plum7tree")],
    'const secret = process.env.S || "plum7tree";': [("secret", "plum7tree")],
    "PASSWORD=${PW:-plum7tree}": [("PASSWORD", "plum7tree")],
    'secret = (\n  "plum7"\n  "tree8"\n)': [("secret", "plum7"), ("secret", "tree8")],
    'private_key = """k3y+v4lue\nk3y+v4lue"""': [
        ("private_key", "k3y+v4lue\nk3y+v4lue")
    ],
    'a = "plum7tree"\nself.b = a\npassword = self.b': [("password", "plum7tree")],
    'a = "plum7"; b = "tree8"; token = a + b': [("token", "plum7"), ("token", "tree8")],
    'a = "k3y-v4lue"\nauthorization = f"Bearer {a}"': [("authorization", "k3y-v4lue")],
    'A=plum7tree\nPASSWORD="${A}"': [("PASSWORD", "plum7tree")],
    "base: &shared plum7tree\npassword: *shared": [("password", "plum7tree")],
    'a = "plum7tree"\na = "pear8tree"\nsecret = a\na = "fig9tree"': [
        ("secret", "pear8tree")
    ],
    'user, password = "ann4", "plum7tree"  # both': [("password", "plum7tree")],
    'secret, user := "plum7tree", "ann4"': [("secret", "plum7tree")],
    'a, b = "plum7tree", "ann4"\na, b = b, a\nsecret = b': [("secret", "plum7tree")],
    'connect(\n  host, password = "plum7tree", port = 5432)': [
        ("password", "plum7tree")
    ],
    'a = "plum7"\na += "tree8"\ntoken = a': [("token", "plum7"), ("token", "tree8")],
    'secret = "plum7" if live else "tree8"': [("secret", "plum7"), ("secret", "tree8")],
    'secret = live ? "plum7" : "tree8";': [("secret", "plum7"), ("secret", "tree8")],
    'if (x) {\n  a = "plum7";\n} else {\n  a = "tree8";\n}\nsecret = a;': [
        ("secret", "plum7"),
        ("secret", "tree8"),
    ],
    "tls:\n  private_key: |\n    k3y+v4lue\n    k3y\n  port: 1": [
        ("private_key", "k3y+v4lue\n    k3y")
    ],
    "run: |\n  cd app\n  export TOKEN=k3y-v4lue\n": [("TOKEN", "k3y-v4lue")],
    "url: postgres://ann:plum7tree@h.test:5432/db": [("password", "plum7tree")],
    'a = "plum7tree"\nurl = f"redis://:{a}@h.test"': [("password", "plum7tree")],
    "ftp://user:password@h.test or https://h.test:8080/@ann4 or amqp://ann:${PW}@h.test": [],
    'a = "plum7tree"\na = input()\npassword = a': [],
    'password_file = "plum7.txt"; token_count = "12ab"; bypass = "plum7tree"': [],
    'if password == "plum7tree" or secret != "pear8tree": pass': [],
    'password = "<your password>"; secret = "xxxxxxxx"; token = "{{ vault }}"; pwd = ""': [],
    "password = newPassword; secret = load(path); token = $TOKEN_2; pass = ${PW2}": [],
    "Here is the secret: always stir twice. The key: patience.": [],
    'password = "never closed 9': [],
    'authorization = "Basic %s"; credentials = "{0}:{1}"': [],
    prose(1): [],
}


def test_detects_literals_that_flow_to_sensitive_names(spark):
    rows = scan_secrets(
        make_documents_df(spark, list(SECRET_CASES)), shapes=[]
    ).collect()
    actual = {
        row.text: [(s.name, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    }
    assert actual == SECRET_CASES
    assert all(0.5 <= secret.score <= 1 for row in rows for secret in row.secrets)


def test_propagation_matches_straight_line_execution():
    rng = random.Random(13)
    for _ in range(300):
        lines, literals, expected = [], {}, set()
        for i in range(8):
            name = rng.choice(["a", "b", "c", "password"])
            operands = rng.sample(
                sorted(literals), min(len(literals), rng.randint(0, 2))
            )
            lines.append(f"{name} = {' + '.join([*operands, repr(f'part{i}')])}")
            literals[name] = {f"part{i}"}.union(*map(literals.get, operands))
            expected |= literals[name] if name == "password" else set()
        assert {
            finding[2] for finding in find_sensitive_literals("\n".join(lines))
        } == expected


def test_propagation_matches_execution_of_all_branches():
    rng = random.Random(14)

    def make_assignment(index):
        name = rng.choice("abc")
        operator = rng.choice(["=", "=", "+="])
        operands = [*rng.sample("abc", rng.randint(0, 1)), repr(f"part{index} ")]
        return f"{name} {operator} {' + '.join(operands)}"

    for _ in range(300):
        lines = ["a, b, c = 'partA ', 'partB ', 'partC '"]
        for n in range(4):
            lines += [
                f"if taken[{n}]:",
                f"    {make_assignment(n)}",
                f"    {make_assignment(n + 4)}",
            ]
            lines += [make_assignment(n + 8)] * rng.randint(0, 1)
        program, expected = "\n".join([*lines, "password = a"]), set()
        for taken in product([False, True], repeat=4):
            exec(program, namespace := {"taken": taken})
            expected.update(namespace["password"].split())
        assert {
            finding[2].strip() for finding in find_sensitive_literals(program)
        } == expected


ADVERSARIAL_FRAGMENTS = [
    "a=",
    "a=a+a\n",
    'a="',
    'a="""',
    "<a>",
    "a=?",
    "a",
    "a.",
    'a="b=c"+',
    "a=${",
    "a=(",
]
ADVERSARIAL_FRAGMENTS += [
    "a,",
    "a, b = 1,\n",
    "a://b:",
    "a: |\n ",
    "a=1\n a=a\n",
    "a=b if ",
    "a, b = (\n",
]


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    findings = list(
        find_sensitive_literals(f'{piece * 60_000}\n\n;password = "plum7tree"')
    )
    assert findings[0][2] == "plum7tree" and time.process_time() - start_time < 10


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    patterns = {
        "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)"""
        r"""["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    rng = random.Random(13)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "01234567",
        "cafe",
        "😀",
        "\n",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=300)) for _ in range(200))]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_findings(spark, str(tmp_path)).collect()
    for row in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, min_length) in enumerate(zip(patterns, (12, 18, 16)))
            for match in re.finditer(patterns[kind], texts[row.doc_id] or "")
            if len(match[1]) >= min_length
        )
        serialized_spans = [span[2] for span in spans]
        assert row[1:4] == tuple(
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == serialized_spans
        )
    assert all(any(row[column] for row in rows) for column in (1, 2, 3))
