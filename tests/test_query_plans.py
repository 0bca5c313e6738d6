"""Query plans prune columns and avoid Python execution and Cartesian products."""

import re

import pytest

from ledgerflow.queries import all_queries

COLUMNS_READ = {
    "amount_mismatches": "idedocumento row_no vlrdocumento vlrglosa vlrliquido",
    "audit_sample": "id numano sguf vlrliquido",
    "check_tax_ids": "txtcnpjcpf vlrliquido",
    "decode_kv_messages": "msg_offset msg_partition msg_value",
    "disallowance_rates": "numano txtdescricao vlrdocumento vlrglosa vlrrestituicao",
    "duplicate_claims": "idedocumento nudeputadoid row_no txtcnpjcpf txtnumero vlrdocumento",
    "filing_lag": "datemissao numano nummes",
    "first_digit_test": "nucarteiraparlamentar vlrliquido",
    "member_party_history": "nudeputadoid numano nummes sgpartido",
    "route_legs": "nucarteiraparlamentar txttrecho vlrliquido",
    "supplier_directory": "nudeputadoid numano nummes txtcnpjcpf txtfornecedor vlrliquido",
    "topic_offset_audit": "msg_offset msg_partition msg_time",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_plan_prunes_columns_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    scanned_columns = {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == set(COLUMNS_READ[name].split())
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(vlrliquido,0.00\)", plan_of("first_digit_test")
    )


@pytest.mark.parametrize("name", ["audit_sample", "top_suppliers"])
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["upsert_keyed", "replace_curated_years"])
def test_updated_table_is_read_with_a_plain_scan(plan_of, name):
    assert not re.search("Exchange|Join|Window|Filter ", plan_of(name))


def test_message_json_is_parsed_once(plan_of):
    assert plan_of("reconcile_topic_raw").count("from_json") == 1
