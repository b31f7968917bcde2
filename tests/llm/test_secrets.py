"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
from dataclasses import replace

from labelgrove.llm.secrets import BASE_RULES, RULES, read_ledger, scan_versions
from tests.helpers import assert_same_rows
from tests.llm import brute_force as direct
from tests.llm.texts import EDGE_CASE_DOC_ROWS

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'\U0001f344 é token = "{HEX}" and API_KEY:{ACCESS}',
    "Password='12345' PASSWD = 123456 apikey\":'a.b-c_d'",
    "token: token: abcdefgh, but token=token=abcdefgh",
    "to\u212aen=abcdefgh \u017fecret=abcdefgh secret\t=abcdefgh",
    f"{ACCESS[:-1]} AKIA{ACCESS} {ACCESS.lower()}",
    f"{HEX[:23]} {HEX[:24]}G{HEX.upper()}",
    "x " * 200_000 + HEX,
    None,
]
VERSIONS_SCHEMA = "path string, commit int, text string"


def spans(scanned_df):
    return [(*row[:-1], list(map(tuple, row.findings))) for row in scanned_df.collect()]


def test_base_findings_match_brute_force(docs_of, tmp_path, either_size):
    expected = [
        (doc_id, direct.base_secrets(text)) for doc_id, text in enumerate(TEXTS * 2)
    ]
    assert [len(findings) for _, findings in expected[: len(TEXTS)]] == [
        4,
        2,
        1,
        0,
        1,
        1,
        1,
        0,
    ]
    assert_same_rows(
        spans(scan_versions(docs_of(TEXTS * 2), str(tmp_path / "ledger"))), expected
    )


def test_detects_additional_credential_types(docs_of, tmp_path):
    credentials = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMadeUp==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "MadeUp" * 6,
        "slack": "xoxb-" + "made-up-000",
        "jwt": "eyJMadeUp000.eyJMadeUp000.MadeUp000",
        "url_login": "://someone:madeup@",
    }
    scanned_df = scan_versions(
        docs_of(f"a {text} z" for text in credentials.values()), str(tmp_path)
    )
    expected = [
        (doc_id, [(kind, 2, 2 + len(text))])
        for doc_id, (kind, text) in enumerate(credentials.items())
    ]
    assert_same_rows(spans(scanned_df), expected)


def test_detects_long_credentials_among_long_near_misses(docs_of, tmp_path):
    # Fake credentials for testing.
    credentials = [
        ("jwt", f"eyJ{'MadeUp' * 1000}.eyJMadeUp000.MadeUp000"),
        ("url_login", f"://{'someone' * 100}:madeup@"),
        ("url_login", f"://someone:{'madeup' * 1000}@"),
    ]
    near_misses = f"{'eyJ-' * 100_000} eyJMadeUp000.eyJMadeUp000 ://{'x:' * 100_000}"
    scanned_df = scan_versions(
        docs_of(f"a {text} {near_misses}" for _, text in credentials), str(tmp_path)
    )
    expected = [
        (doc_id, [(kind, 2, 2 + len(text))])
        for doc_id, (kind, text) in enumerate(credentials)
    ]
    assert_same_rows(spans(scanned_df), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, table, tmp_path):
    def scan(rows, rules):
        return spans(
            scan_versions(
                table(rows, VERSIONS_SCHEMA),
                str(tmp_path),
                rules,
                keys=["path", "commit"],
            )
        )

    def make_ledger_rows(texts, rules):
        return [
            (hashlib.sha256(text.encode()).digest(), [rule.version for rule in rules])
            for text in texts
        ]

    history = [("a", 1, ACCESS), ("a", 2, "removed"), ("copy", 2, ACCESS)]
    scan(history, BASE_RULES)
    history += [("moved", 3, ACCESS), ("b", 3, HEX)]
    for _ in range(2):
        assert_same_rows(
            scan(history, BASE_RULES),
            [(*row[:2], direct.base_secrets(row[2])) for row in history],
        )
    expected_ledger = make_ledger_rows([ACCESS, "removed", HEX], BASE_RULES)
    assert_same_rows(
        read_ledger(spark, str(tmp_path)).select("blob", "rules"), expected_ledger
    )

    stricter_rule = replace(BASE_RULES[2], min_length=40)
    findings = scan(history[3:], [*BASE_RULES[:2], stricter_rule])
    assert_same_rows(findings, [("moved", 3, [("access", 0, 20)]), ("b", 3, [])])
    expected_ledger += make_ledger_rows([ACCESS, HEX], [stricter_rule])
    assert_same_rows(
        read_ledger(spark, str(tmp_path)).select("blob", "rules"), expected_ledger
    )


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, docs_of, tmp_path):
    initial_findings = spans(scan_versions(docs_of(TEXTS), str(tmp_path)))
    read_ledger(spark, str(tmp_path)).write.parquet(str(tmp_path), mode="append")
    assert_same_rows(
        spans(scan_versions(docs_of(TEXTS), str(tmp_path))), initial_findings
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, tmp_path):
    assert scan_versions(odd_docs.limit(0), str(tmp_path)).isEmpty()
    scanned_df = scan_versions(
        odd_docs, str(tmp_path), RULES, keys=["doc_id", "dotted.name"]
    )
    assert_same_rows(
        spans(scanned_df), [(row[0], "dotted.name", []) for row in EDGE_CASE_DOC_ROWS]
    )
