import pytest
from pyspark.sql.functions import col, lit

from labelgrove.llm.bloom import build_cascade
from labelgrove.llm.urls import classify_urls, read_blocklist
from labelgrove.plans import limits
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import CONFLICTING_COLUMN_NAMES

RULES_SCHEMA = "action string, host string, path string"
RULES = [
    ("block", "net", "/"),
    ("block", "net", "/"),
    ("allow", "Example.NET", "/en/"),
    ("allow", "org", "/fr/"),
    ("allow", "a.test", "/"),
    ("block", "test", "/xy"),
    ("allow", "both.test", None),
    ("block", "both.test", ""),
    ("block", None, "/"),
    ("ponder", "com", "/"),
]
DOMAINS = [("bad.example.org",), ("bad.example.org",), (None,)]
# Each URL with its expected host, path, rule and verdict. The embedded credentials are fake.
CASES = [
    ("https://www.example.net/de/1", "www.example.net", "/de/1", "net/", "block"),
    ("https://www.example.net/de/1", "www.example.net", "/de/1", "net/", "block"),
    (
        "HTTP://WWW.EXAMPLE.NET/en/Ä?x=/#y",
        "www.example.net",
        "/en/Ä",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://anexample.net/en/", "anexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("x://É.com/?u=http://a.net/", "É.com", "/", None, "allow"),
    ("http://a.test/xyz", "a.test", "/xyz", "a.test/", "allow"),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://m.bad.example.org/en/", "m.bad.example.org", "/en/", None, "block"),
    ("http://m.bad.example.org/fr/", "m.bad.example.org", "/fr/", "org/fr/", "allow"),
    (
        "http://me:pw@bad.example.org.:80/",
        "me:pw@bad.example.org.:80",
        "/",
        None,
        "block",
    ),
    ("http://notbad.example.org/\n", "notbad.example.org", "/\n", None, "allow"),
    (
        f"http://{'a.' * 50_000}net/{'p' * 100_000}",
        "a." * 50_000 + "net",
        "/" + "p" * 100_000,
        "net/",
        "block",
    ),
    *[(url, "", "", None, "allow") for url in ("example.net/de/", "", None)],
]


@pytest.fixture(scope="module")
def pages(table, with_clashes):
    return with_clashes(table([case[:1] for case in CASES], "url string"))


@pytest.fixture(scope="module")
def lists(table):
    return table(RULES, RULES_SCHEMA), table(DOMAINS, "domain string")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 8], ids=["cascade", "joined"])
def test_classify_urls_returns_expected_verdicts(
    pages, lists, configure, broadcast_bytes
):
    configure({limits.BROADCAST_BYTES: broadcast_bytes})
    classified_df = classify_urls(
        pages.withColumn("host", lit("replaced")), *lists
    ).drop("blocked_domain")
    assert_same_rows(
        classified_df,
        [(url, *CONFLICTING_COLUMN_NAMES, *outputs) for url, *outputs in CASES],
    )


def test_classification_plan_has_no_join_shuffle_or_python_udf(spark, lists):
    plan = physical_plan(
        classify_urls(
            spark.range(9).selectExpr("concat('http://', id, '.net/') AS url"), *lists
        )
    )
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


def test_bloom_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(40_000).select((col("id") % 20_000).alias("key"))
    members_df = spark.range(0, 30_000, 7).toDF("key")
    cascade = build_cascade(members_df, universe_df, bits_per_key=3)
    assert len(cascade.levels) > 4
    assert (
        universe_df.filter(cascade.levels[0].might_contain(col("key")))
        .filter("key % 7 != 0")
        .count()
        > 1000
    )
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("key") % 7 == 0)
    ).isEmpty()


def test_handles_empty_inputs(pages, lists):
    assert classify_urls(pages.limit(0), *lists).isEmpty()
    classified_df = classify_urls(pages, *[df.limit(0) for df in lists])
    assert classified_df.filter("verdict = 'allow' AND rule IS NULL").count() == len(
        CASES
    )


def test_reads_blocklist_from_plain_and_hosts_files(spark, tmp_path):
    # Both blocklists are synthetic test data.
    (tmp_path / "plain").write_text(
        "\ufeffa.test\r\n\n#see: b.test\n *.c.test. # why\n192.0.2.1 # address", "utf-8"
    )
    (tmp_path / "hosts").write_text("0.0.0.0 d.test\te.test\n::1  f.test\n")
    domains_df = read_blocklist(spark, str(tmp_path))
    assert_same_rows(
        domains_df, zip(["a.test", "c.test", "192.0.2.1", "d.test", "e.test", "f.test"])
    )
