"""Tests for page-range API scans, byte-range downloads and scan pruning by filter values.

The sites, files and token are synthetic.
"""

import hashlib
import json
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.filters import match_filters
from ledgerflow.operators.pruning import build_pruning_predicates
from ledgerflow.sources import api, files
from ledgerflow.sources.downloads import BulkSource, mirror_latest, requested
from ledgerflow.sources.page_ranges import find_last_page
from ledgerflow.sources.pages import traverse_scans
from ledgerflow.sources.transfers import PARTS_FOLDER
from tests import made_up
from tests.fake_site import FakeFileSite, FakeSite
from tests.support import assert_same_rows, collect_rows

API = "https://api.example.invalid/v1/"
SITE = "https://files.example.invalid"
CONTENT = random.Random(0).randbytes(950)


def page_url(table, page_no):
    return f"{API}dataset/d/{table}/data/?page={page_no}"


def page(next_url, *states):
    return (
        200,
        json.dumps(
            {"next": next_url, "results": [{"sguf": state} for state in states]}
        ).encode(),
    )


def make_paginated_responses(table, n_pages):
    urls = [*(page_url(table, page_no) for page_no in range(1, n_pages + 1)), None]
    return {
        url: [page(next_url, url, "again")] for url, next_url in zip(urls, urls[1:])
    }


def make_scans_df(spark, page_counts):
    rows = [
        {"scan_id": scan_id, "dataset": "d", "table_name": table}
        for scan_id, table in enumerate(page_counts)
    ]
    table = made_up.arrow_table("api_scans", rows)
    return spark.createDataFrame(
        table.append_column("n_pages", [list(page_counts.values())])
    )


def test_scan_is_split_across_tasks_and_fetches_each_page_once(spark, tmp_path):
    site = FakeSite(make_paginated_responses("t", 40), tmp_path)
    scans_df = make_scans_df(spark, {"t": 40})
    responses_df = api.fetch_responses(
        scans_df, api.ApiClient(API, "made-up-token", opener=site), connections=4
    )
    assert responses_df.select(F.input_file_name()).distinct().count() == 4
    assert sorted(request["url"] for request in site.requests()) == sorted(site.answers)
    assert {request["headers"]["Authorization"] for request in site.requests()} == {
        "Token made-up-token"
    }
    df = (
        traverse_scans(scans_df, responses_df, API)
        .records(["sguf"])
        .filter("item_no = 1")
        .select("page_no", "sguf")
    )
    assert sorted(df.collect()) == list(enumerate(site.answers, 1))


@pytest.mark.parametrize("n_pages", [1, 2, 3, 4, 5, 64, 65, 1000, 3_000_000])
def test_find_last_page_uses_logarithmic_number_of_probes(n_pages):
    probed = []
    assert (
        find_last_page(lambda page_no: probed.append(page_no) or page_no < n_pages)
        == n_pages
    )
    assert len(set(probed)) == len(probed) <= 2 * n_pages.bit_length()


def test_page_probing_retries_on_rate_limit_and_terminates(tmp_path):
    responses = {
        **make_paginated_responses("busy", 6),
        **make_paginated_responses("wraps", 3),
        **make_paginated_responses("stuck", 6),
    }
    responses[page_url("busy", 4)][:0] = [(429, b"")] * 2
    responses[page_url("wraps", 4)] = responses[page_url("wraps", 1)]
    responses[page_url("stuck", 2)] = [(429, b"")]
    responses[page_url("cursor", 1)] = [page(f"{API}?cursor=abc")]
    client = api.ApiClient(
        API, retry_wait_seconds=0, max_retries=2, opener=FakeSite(responses, tmp_path)
    )
    expected = {"busy": 6, "wraps": 3, "stuck": 2, "cursor": 1, "absent": 1}
    assert {table: client.n_pages(page_url(table, 1)) for table in expected} == expected
    assert find_last_page(lambda page_no: True) == 1


def test_scan_with_unknown_page_count_is_probed_once_then_split(harsh_spark, tmp_path):
    site = FakeSite(
        {**make_paginated_responses("new", 40), **make_paginated_responses("known", 2)},
        tmp_path,
    )
    client = api.ApiClient(API, opener=site)
    scans_df = make_scans_df(harsh_spark, {"new": None, "known": 2})
    scans_df = scans_df.union(
        scans_df.filter("scan_id = 0").withColumn("scan_id", F.lit(2))
    )
    counted_df = api.count_pages(scans_df, client, connections=4)
    assert sorted(counted_df.select("scan_id", "n_pages").collect()) == [
        (0, 40),
        (1, 2),
        (2, 40),
    ]
    assert len(site.requests()) == 12

    responses_df = api.fetch_responses(counted_df, client, connections=4)
    assert len(site.requests()) == 12 + 42
    assert (
        responses_df.filter(F.col("url").contains("/new/"))
        .select(F.input_file_name())
        .distinct()
        .count()
        == 4
    )
    assert traverse_scans(scans_df, responses_df, API).records(
        ["sguf"]
    ).count() == 2 * (40 + 2 + 40)


def test_ranged_scan_matches_sequential_scan_regardless_of_page_count(
    spark, tmp_path_factory
):
    page_counts = {
        "grown": 8,
        "shrunk": 30,
        "skips": 14,
        "loops": 14,
        "breaks": 14,
        "busy": 14,
        "unknown": None,
    }
    responses = {
        url: replies
        for table in page_counts
        for url, replies in make_paginated_responses(table, 14).items()
    }
    responses[page_url("skips", 2)] = [page(page_url("skips", 11), "skips")]
    responses[page_url("loops", 12)] = [page(page_url("loops", 3), "loops")]
    responses[page_url("breaks", 9)] = [(500, b"")]
    responses[page_url("busy", 10)].insert(0, (429, b""))

    def run_scans(scans_df):
        client = api.ApiClient(
            API,
            retry_wait_seconds=0,
            opener=FakeSite(responses, tmp_path_factory.mktemp("site")),
        )
        return traverse_scans(scans_df, api.fetch_responses(scans_df, client), API)

    ranged = run_scans(make_scans_df(spark, page_counts))
    sequential = run_scans(make_scans_df(spark, page_counts).drop("n_pages"))
    audit_rows = collect_rows(ranged.audit().orderBy("scan_id"))
    assert [row["n_pages"] for row in audit_rows] == [14, 14, 6, 12, 8, 14, 14]
    assert_same_rows(audit_rows, collect_rows(sequential.audit()))
    assert_same_rows(
        collect_rows(ranged.records(["sguf"])),
        collect_rows(sequential.records(["sguf"])),
    )


def test_relative_link_resolution_is_opt_in_and_does_not_leak_token(tmp_path):
    external_url = "https://other.example.invalid/3"
    responses = {
        API: [page("two")],
        f"{API}two": [page(external_url.removeprefix("https:"))],
        external_url: [page(None)],
    }
    client = api.ApiClient(API, "made-up-token", opener=FakeSite(responses, tmp_path))
    assert [request["status"] for request in client.scan(API)] == [200, None]
    requests = replace(client, resolve_links=True).scan(API)
    assert [(request["status"], request["token_sent"]) for request in requests] == [
        (200, True)
    ] * 2 + [(200, False)]


@pytest.fixture
def download(spark, tmp_path, tmp_path_factory):
    """Provide a function that downloads over a stale file and returns (manifest row, file bytes, requested ranges)."""
    target = tmp_path / "d" / "t.csv.gz"
    target.parent.mkdir()
    target.write_bytes(b"stale")

    def run_download(content=CONTENT, make_opener=lambda site: site, **site_options):
        site = FakeFileSite(
            {f"{SITE}/d/t.csv.gz": [(200, content)]},
            tmp_path_factory.mktemp("site"),
            **site_options,
        )
        source = BulkSource(SITE, 3, make_opener(site), part_bytes=100)
        (row,) = mirror_latest(
            requested(spark, [("d", "t")]), str(tmp_path), source
        ).collect()
        assert not any(
            "Authorization" in request["headers"] for request in site.requests()
        )
        return row, target.read_bytes(), site.ranges()

    return run_download


def test_resumed_download_fetches_only_missing_and_corrupt_ranges(download, tmp_path):
    row, content, ranges = download(cuts=(300, 900))
    assert "closed early" in row.error and content == b"stale" and len(ranges) == 10
    next((tmp_path / PARTS_FOLDER).glob("*-500-600")).write_bytes(bytes(100))
    row, content, ranges = download()
    assert ranges == ["bytes=300-399", "bytes=500-599", "bytes=900-949"]
    assert (content, row.error, row.n_bytes, row.sha256) == (
        CONTENT,
        None,
        950,
        hashlib.sha256(CONTENT).hexdigest(),
    )


def test_download_does_not_mix_parts_from_different_versions(download, tmp_path):
    def make_mixed_version_opener(site):
        updated_site = replace(site, version='"2"')
        return lambda request: (
            updated_site if "500" in request.get_header("Range", "") else site
        )(request)

    row, content, _ = download(make_opener=make_mixed_version_opener)
    assert "changed" in row.error and content == b"stale"
    stale_parts = set((tmp_path / PARTS_FOLDER).iterdir())
    _, content, ranges = download(CONTENT[::-1], version='"2"')
    assert content == CONTENT[::-1] and len(ranges) == 10
    assert set((tmp_path / PARTS_FOLDER).iterdir()) == stale_parts


def test_weak_etag_falls_back_to_atomic_full_download(download):
    assert download(version='W/"1"', cuts=(0,))[1:] == (b"stale", [])
    assert download(version='W/"1"')[1:] == (CONTENT, [])


def test_corrupt_write_does_not_replace_existing_file(tmp_path, monkeypatch):
    def open_corrupt_output(uri):
        stream = open_output(uri)
        stream.write(b"noise")
        return stream

    target = tmp_path / "t.csv.gz"
    open_output = files.open_output
    target.write_bytes(b"stale")
    monkeypatch.setattr(files, "open_output", open_corrupt_output)
    with pytest.raises(OSError, match="damaged"):
        files.store_verified(f"file:{target}", [CONTENT])
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"stale"]


def rows_scanned(df, folder):
    """Return the `numOutputRows` metric for the scan of `folder`. `df` must already have been collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    (scan,) = [
        scan for scan in scans if folder in str(scan.relation().location().rootPaths())
    ]
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("n_members", [3, 1500], ids=["listed", "ranges"])
def test_selective_filters_prune_the_scan(spark, tmp_path, capsys, n_members):
    session = spark.newSession()
    folder = str(tmp_path / "export")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    columns = "id", "lpad(id div 2, 6, '0') AS member", "CAST(id % 2 AS STRING) AS year"
    session.range(40_000, numPartitions=20).selectExpr(*columns).write.parquet(folder)
    filters = "array(named_struct('field', 'year', 'wanted', '1'), named_struct('field', 'member', 'wanted', member))"
    requests_df = session.range(n_members).selectExpr(
        "id AS request", "lpad(id, 6, '0') AS member"
    )
    requests_df = requests_df.selectExpr("request", f"{filters} AS filters")

    matches_df = match_filters(
        session.read.parquet(folder), requests_df, ["year", "member"], ["id"]
    )
    assert sorted(matches_df.collect()) == [
        (request, 2 * request + 1) for request in range(n_members)
    ]
    assert rows_scanned(matches_df, folder) <= 4000
    matches_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*(In|GreaterThanOrEqual)\(member", capsys.readouterr().out
    )


def test_range_predicates_retain_all_requested_values(spark):
    values = ["", " ", "a", "A", "é", "￿", "😀", "z" * 300, *map(str, range(40))]
    filter_values_df = spark.createDataFrame(
        [("a.b", value) for value in values], "field string, value string"
    )
    predicate = build_pruning_predicates(filter_values_df, max_listed=5, n_ranges=3)[
        "a.b"
    ]
    assert filter_values_df.select(F.col("value").alias("a.b")).filter(
        predicate
    ).count() == len(values)
