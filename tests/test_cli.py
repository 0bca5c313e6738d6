"""End-to-end CLI tests using local directories."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest

from ledgerflow import cli
from ledgerflow.expenses import CURATED, RAW, SOURCE_FIELDS
from ledgerflow.queries.tables import RECORDED_API, new_namespace
from ledgerflow.sinks import FolderTopic, KeyedTable, Table
from ledgerflow.sources.api import ApiClient
from ledgerflow.sources.downloads import BulkSource
from ledgerflow.streaming.spending import SpendTotals
from tests import made_up
from tests.fake_site import FakeSite

CLAIMS = [
    {"idedocumento": str(document_id), "numano": year, "vlrliquido": "1.5"}
    for document_id, year in enumerate(["2022", "2023"], 1)
]
BLANK_ROW = dict.fromkeys(SOURCE_FIELDS, "")
SNAPSHOT = made_up.gzip_csv(
    made_up.snapshot_records([{**BLANK_ROW, **claim} for claim in CLAIMS])
)


@pytest.fixture
def command(spark, tmp_path):
    """Write the input files and return a CLI runner that expands `~` to the test's temporary directory."""
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "claims.csv.gz").write_bytes(SNAPSHOT)
    export_rows = [{**claim, "row_no": row_no} for row_no, claim in enumerate(CLAIMS)]
    pq.write_table(
        made_up.arrow_table("expense_rows", export_rows), tmp_path / "export.parquet"
    )
    return lambda command_line: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
    )


def test_monthly_run_is_idempotent_per_run_id(command, spark, tmp_path):
    for _ in range(2):
        assert (
            command(
                "monthly-run --run-id 2024-04 --files ~/files --curated ~/c --topic ~/t --raw ~/r --work ~/w"
            )
            == 0
        )
    sinks = (
        Table(spark, f"{tmp_path}/c"),
        FolderTopic(spark, f"{tmp_path}/t"),
        KeyedTable(spark, f"{tmp_path}/r", RAW),
    )
    assert [sink.read().count() for sink in sinks] == [2, 2, 2]


def test_rejected_file_sets_exit_code(command, spark, tmp_path):
    (tmp_path / "files" / "cut.csv.gz").write_bytes(SNAPSHOT[:-9])
    for _ in range(2):
        assert (
            command("load-curated --files ~/files --table ~/c --work ~/w --run-id one")
            == cli.EXIT_INPUT_REJECTED
        )
    assert (
        command("load-new --files ~/files --table ~/n --work ~/w")
        == cli.EXIT_INPUT_REJECTED
    )
    assert [Table(spark, f"{tmp_path}/{name}").read().count() for name in "cn"] == [
        2,
        2,
    ]


def test_load_new_into_catalog_table_is_idempotent(command, spark):
    table_name = f"{new_namespace()}.claims"
    for _ in range(2):
        assert (
            command(f"load-new --files ~/files --table catalog:{table_name} --work ~/w")
            == 0
        )
    assert sorted(row.id for row in spark.table(table_name).collect()) == [1, 2]


def test_ingests_from_site_via_topic_into_raw_and_curated_tables(
    command, spark, tmp_path, monkeypatch
):
    site = FakeSite(
        {"https://files.example.invalid/set/claims.csv.gz": [(200, SNAPSHOT)]}, tmp_path
    )
    monkeypatch.setattr(cli, "BulkSource", partial(BulkSource, opener=site))
    assert (
        command(
            "mirror --fetch https://files.example.invalid set/claims --target ~/mirror"
        )
        == 0
    )
    assert command("publish --files ~/mirror --topic ~/t --work ~/w") == 0
    assert (
        command(
            "publish --fetch https://files.example.invalid set/claims --format pairs --topic ~/t --work ~/w"
        )
        == 0
    )
    assert command("replay --export ~/export.parquet --topic ~/t --passes 2") == 0
    assert (
        command("consume --topic ~/t --table ~/r --rejects ~/x --checkpoint ~/k") == 0
    )
    assert KeyedTable(spark, f"{tmp_path}/r", RAW).read().count() == 2
    assert command("readmit --rejects ~/x --table ~/r") == 0
    assert command("load-raw --files ~/files --table ~/r --work ~/w") == 0
    assert KeyedTable(spark, f"{tmp_path}/r", RAW).read().count() == 10
    assert command("maintain --raw ~/r --drop-copies") == 0
    assert KeyedTable(spark, f"{tmp_path}/r", RAW).read().count() == 4
    assert command("promote --raw ~/r --table ~/c --rejects ~/y") == 0
    assert sorted(
        row.numano for row in Table(spark, f"{tmp_path}/c", CURATED).read().collect()
    ) == [2022, 2023]
    assert (
        command("watch dead-letters --topic ~/t --folder ~/d")
        == command("watch totals --topic ~/t --folder ~/s")
        == 0
    )
    assert SpendTotals(spark, f"{tmp_path}/s").result().count() == 2


def test_load_api_fetches_once_per_run_id(command, spark, tmp_path, monkeypatch):
    site = FakeSite(
        {made_up.scan_url([]): [(200, json.dumps({"results": CLAIMS * 2}).encode())]},
        tmp_path,
    )
    monkeypatch.setattr(cli, "ApiClient", partial(ApiClient, opener=site))
    scans = [{"scan_id": 1, "dataset": "set", "table_name": "table"}]
    pq.write_table(made_up.arrow_table("api_scans", scans), tmp_path / "scans.parquet")
    for _ in range(2):
        assert (
            command(
                f"load-api --scans ~/scans.parquet --api-url {RECORDED_API} --table ~/c --work ~/w --run-id 1"
            )
            == 0
        )
    assert (
        Table(spark, f"{tmp_path}/c").read().count() == 2 and len(site.requests()) == 1
    )


def test_refreshes_tables_from_export_and_writes_csv(command, spark, tmp_path):
    assert command("merge --export ~/export.parquet --table ~/m --rejects ~/x") == 0
    assert (
        command(
            "replace-years --export ~/export.parquet --table ~/c --rejects ~/y --years 2023"
        )
        == 0
    )
    assert (
        command("maintain --table ~/c")
        == command("export-csv --table ~/c --target ~/csv")
        == 0
    )
    assert [Table(spark, f"{tmp_path}/{name}").read().count() for name in "mc"] == [
        2,
        1,
    ]
    assert [path.name for path in (tmp_path / "csv").glob("export-*/folder=*")] == [
        "folder=2023"
    ]


def test_query_writes_result_to_output_path(command, datasets, tmp_path):
    assert (
        command(
            f"query profile_columns --data {datasets['awkward'].folder} --output ~/out"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 29


def test_tables_migrated_to_catalog_accept_new_loads(command, spark):
    assert (
        command(
            "monthly-run --run-id 1 --files ~/files --curated ~/c --topic ~/old --raw ~/r --work ~/w"
        )
        == 0
    )
    assert command("publish --files ~/files --topic ~/t --work ~/w") == 0
    for _ in range(2):
        source_args = "--curated ~/c --raw ~/r --files ~/files --topic ~/t"
        assert (
            command(
                f"migrate --namespace moved {source_args} --checkpoint ~/k --work ~/w --run-id 1"
            )
            == 0
        )
    assert (
        command(
            "load-curated --files ~/files --table catalog:moved.typed_claims --work ~/w"
        )
        == 0
    )
    assert (
        command("load-raw --files ~/files --table catalog:moved.raw_claims --work ~/w")
        == 0
    )
    assert dict(spark.table("moved.claims").groupBy("stored_in").count().collect()) == {
        "typed": 6,
        "raw": 6,
    }


def test_delivers_and_replicates_export(command, spark, tmp_path):
    assert (
        command(
            "deliver --export ~/export.parquet --destination ~/d --rejects ~/x --max-row-bytes 7"
        )
        == 0
    )
    assert command("maintain --table ~/x --rewrite") == 0
    assert [row.reason for row in Table(spark, f"{tmp_path}/x").read().collect()] == [
        "too_large"
    ] * 2
    assert (
        command("publish-changes --export ~/export.parquet --topic ~/t --rejects ~/y")
        == 0
    )
    assert (
        command(
            "replicate --topic ~/t --replica catalog:copies.documents --rejects ~/z --checkpoint ~/k"
        )
        == 0
    )
    assert spark.table("copies.documents").count() == 2


def test_load_api_can_count_pages_before_loading(command, spark, tmp_path, monkeypatch):
    urls = [
        *(f"{RECORDED_API}dataset/d/t/data/?page={page_no}" for page_no in (1, 2, 3)),
        None,
    ]
    pages = [
        {"next": next_url, "results": [{"numano": str(2020 + i)}]}
        for i, next_url in enumerate(urls[1:])
    ]
    site = FakeSite(
        {url: [(200, json.dumps(page).encode())] for url, page in zip(urls, pages)},
        tmp_path,
    )
    monkeypatch.setattr(cli, "ApiClient", partial(ApiClient, opener=site))
    scans = made_up.arrow_table(
        "api_scans", [{"scan_id": 1, "dataset": "d", "table_name": "t"}]
    )
    pq.write_table(scans, tmp_path / "scans")
    assert (
        command(
            f"load-api --count-pages --scans ~/scans --api-url {RECORDED_API} --table ~/c --work ~/w"
        )
        == 0
    )
    assert [
        row.numano
        for row in Table(spark, f"{tmp_path}/c").read().orderBy("id").collect()
    ] == [2020, 2021, 2022]
    assert len(site.requests()) == 4 + 3
