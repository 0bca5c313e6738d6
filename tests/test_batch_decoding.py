"""Tests that each message batch is decoded once and the number regex only runs on JSON that may contain numbers."""

from pyspark.sql import functions as F

from ledgerflow.expenses import RAW
from ledgerflow.functions.json import _may_contain_numbers, parse_object
from ledgerflow.queries import tables
from ledgerflow.spec import text_fields
from ledgerflow.streaming import consumers


def test_batch_is_decoded_once_before_both_writes(spark, tmp_path):
    topic = tables.new_topic(spark)
    table = tables.new_keyed_table(spark, RAW)
    rejects = tables.new_rejects(spark)
    topic.publish(
        spark.range(20).selectExpr(
            "IF(id = 0, 'junk', to_json(struct(string(id) AS id))) AS msg_value"
        )
    )
    n_decoded = spark.sparkContext.accumulator(0)
    counts_before_write = []
    original_appending = rejects.appending

    @F.udf("string")
    def count_decoded(reason):
        n_decoded.add(1)
        return reason

    def decode(batch, spec):
        return consumers.json_records(batch, spec).withColumn(
            "reason", count_decoded("reason")
        )

    rejects.appending = lambda *args: counts_before_write.append(
        n_decoded.value
    ) or original_appending(*args)
    consumers.consume(topic, table, rejects, str(tmp_path), decode)
    assert (counts_before_write, n_decoded.value) == ([20], 20)
    assert (table.read().count(), rejects.read().count()) == (19, 1)


def test_number_regex_is_skipped_only_when_all_values_are_strings(spark):
    cases = [
        ('{"a":"1.50","b":"12:30:00,1.5"}', False, "1.50"),
        ('{"a":1.50}', True, "1.50"),
        ('{"b":":","a": 1e2}', True, "1e2"),
        ('{"a":{"k\\":":1.50}}', True, '{"k\\":":1.50}'),
        *[(f'{{"a"{space}:1.50}}', True, "1.50") for space in " \t\n\r"],
    ]
    json_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    result_df = json_df.select(
        "text",
        _may_contain_numbers(F.col("text")),
        parse_object("text", text_fields("a"))["a"],
    )
    assert result_df.collect() == cases
