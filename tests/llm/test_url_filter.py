"""Tests for the URL filter against a brute-force check of every rule on every URL. All hosts are fictitious."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.llm import digest_array, jobs
from shelfcast.llm.digest_array import open_digest_array
from shelfcast.llm.url_filter import build_url_index, drop_blocked, classify_urls
from tests.compare import values
from tests.llm.samples import (
    lower,
    sort_rows,
    read_rows,
    table,
    add_conflicting_columns,
    write_table,
)

PAGE_TYPES = {"page_id": pa.int64(), "url": pa.string()}
RULE_TYPES = dict.fromkeys(("host", "path", "verdict"), pa.string())

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "org/es/",
        "://",
        "://org",
        "x://ORG/",
        "http://notorg/",
        "http://org?x=/es/",
        "http://.org/#/es/",
    ),
    *(
        "http://example.org/ES/",
        "http://EXAMPLE.org/en/1",
        "http://example.org/en/2?to=http://example.org/es/",
    ),
    *(
        "http://a.com:80/de/",
        "http://a.com./de/",
        "http://É.com/de/\nx",
        "http://a.org\n/",
        "http://a..com/fr/é🙂",
    ),
    "http://" + "a." * 100_000 + "example.org/es/" + "x" * 500_000,
]


def brute_force_url_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


@pytest.mark.parametrize(
    "case", ["one shard", "many shards", "colliding digests", "remote store"]
)
def test_verdicts_match_brute_force(spark, tmp_path, monkeypatch, case):
    if case == "colliding digests":
        monkeypatch.setattr(digest_array, "_digest", lambda text: F.xxhash64(text) % 3)
    if case == "remote store":
        monkeypatch.setattr(digest_array, "_is_mounted", lambda uri: False)
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "ba", "é"], repeat=size)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/🙂", "/x/🙂/z"]
    rules = [
        (rng.choice(hosts[:12]), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *[f"https://{host.title()}{path}?q=/x" for host, path in product(hosts, paths)],
    ]
    rows = [*enumerate(urls), (None, urls[-1]), (0, None)]

    shard_bytes = 150 if case in ("many shards", "colliding digests") else 10**6
    index = build_url_index(
        table(spark, RULE_TYPES, rules), tmp_path / "rule index", shard_bytes
    )
    pages_df = add_conflicting_columns(table(spark, PAGE_TYPES, rows))
    classified_df = classify_urls(pages_df, index, into="host", default="block")
    assert classified_df.columns == pages_df.columns
    expected = [
        (page_id, *brute_force_url_verdict(url, rules, "block"))
        for page_id, url in rows
    ]
    assert values(classified_df.select("page_id", "host.*")) == sort_rows(expected)


def test_job_with_block_list_matches_brute_force_without_shuffle(
    spark, sample_dir, tmp_path, capsys
):
    rows = list(
        enumerate(
            [*EDGE_CASE_URLS, *[row["url"] for row in read_rows(sample_dir, "pages")]]
        )
    )
    (tmp_path / "list.txt").write_text(
        "# Trackers\n\n ADS-track.example.org \r\nhttps://example.net/fr/ # French\n"
    )
    report_df = jobs.url_verdicts(
        spark,
        write_table(tmp_path, "pages", PAGE_TYPES, rows),
        block_list=f"{tmp_path}/list.txt",
    )
    rules = [
        *jobs.URL_RULES,
        ("ads-track.example.org", "", "block"),
        ("example.net", "/fr/", "block"),
    ]
    assert values(report_df) == [
        (page_id, *brute_force_url_verdict(url, rules)) for page_id, url in rows
    ]
    report_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("EvalPython") == 2


def test_drop_blocked_handles_malformed_rules_and_obfuscated_hosts(spark, tmp_path):
    rules = [
        ("Bad.test", None, "block"),
        ("ok.test", "ads", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    index = build_url_index(
        table(spark, RULE_TYPES, [*rules, ("test", "/", None)]), tmp_path
    )
    allowed = [None, "http://bad.test@ok.test/", "http://notbad.test/"]
    blocked = [
        "http://bad.test",
        "http://me:pw@www.bad.test.:8080/",
        "http://ok.test/ads/1",
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGE_TYPES, list(enumerate(allowed + blocked)))
    )
    filtered_df = drop_blocked(pages_df, index)
    assert (filtered_df.columns, values(filtered_df, "url")) == (
        pages_df.columns,
        allowed,
    )


def test_empty_tables_invalid_verdict_and_index_copy_limit(
    spark, tmp_path, monkeypatch
):
    index = build_url_index(table(spark, RULE_TYPES, []), tmp_path)
    assert classify_urls(table(spark, PAGE_TYPES, []), index).isEmpty()
    with pytest.raises(PySparkException, match="not deny"):
        build_url_index(table(spark, RULE_TYPES, [("a.test", "/", "deny")]), tmp_path)
    assert (
        drop_blocked(
            table(spark, PAGE_TYPES, [(1, "http://a.test/")]),
            open_digest_array(spark, tmp_path),
        ).count()
        == 1
    )
    monkeypatch.setattr(digest_array, "_is_mounted", lambda uri: False)
    with pytest.raises(ValueError, match="too many to copy"):
        open_digest_array(spark, tmp_path, max_copied_bytes=1)
