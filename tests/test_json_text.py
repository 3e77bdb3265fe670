"""Names and numbers at the edges of their JSON text, and log lines in a fresh session."""

import pytest

from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.operators.logs import exception_groups, with_fields
from patchwork.spec import CAR_WIDE


@pytest.mark.parametrize(("number", "text"), [("1.0", "1.0"), ("1", "1"), ("-0.5", "-0.5"), ("true", "true")])
def test_numeric_names_keep_their_text(spark, number, text):
    direct = spark.createDataFrame([(f'{{"Name":{number},"Year":{number}}}',)], "value string")
    row = decode_direct(direct, CAR_WIDE).first()
    assert (row.name, row.year) == (text, text)
    change = f'{{"payload":{{"before":{{"id":1}},"after":{{"id":1,"name":{number}}}}}}}'
    assert decode_change(spark.createDataFrame([(change,)], "value string")).first().name == text


@pytest.mark.parametrize(("number", "value"), [
    ("0.99999999999999999999", 0), ('"12.9999999999999999999"', 12), ('"-1.99999999999999999999999"', -1), ("1.5e3", 1500),
])
def test_long_fractions_are_truncated(spark, number, value):
    frame = spark.createDataFrame([(f'{{"Name":"a","Horsepower":{number}}}',)], "value string")
    assert decode_direct(frame).first().horsepower == value


def test_repeated_keys_parse_without_a_decoder_having_run(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = spark.createDataFrame([("f", 1, '{"log":"a","log":"b"}')], "path string, line_no long, line string")
    row = with_fields(lines).first()
    assert (row.log, row.json_error) == ("b", False)


def test_bare_exception_and_error_classes_are_heads(spark):
    output = ["java.lang.Error: x", "java.lang.Exception", "a.b.MyError: y", "Error: no package", "a.b.Errors: no"]
    parsed = spark.createDataFrame([("f", i, t) for i, t in enumerate(output)], "path string, line_no long, output string")
    assert sorted(r.exception for r in exception_groups(parsed).collect()) == ["a.b.MyError", "java.lang.Error", "java.lang.Exception"]
