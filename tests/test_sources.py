import pytest

from rowsmith.sources.text import parse_delimited, read_delimited, read_lines

SCHEMA = [("id", "int"), ("name", "string"), ("price", "double")]


def test_typed_fields_and_extra_fields_ignored(spark):
    lines = spark.createDataFrame([("1\tpen\t2.5",), ("2\tink\t3\textra",), (" 3 \t笔\t-1",)], "value string")
    got = sorted(tuple(r) for r in parse_delimited(lines, SCHEMA).collect())
    assert got == [(1, "pen", 2.5), (2, "ink", 3.0), (3, "笔", -1.0)]


@pytest.mark.parametrize("bad", ["x\tpen\t2.5", "1\tpen", "1\tpen\tcheap", ""])
def test_strict_parsing_fails_on_bad_lines(spark, bad):
    lines = spark.createDataFrame([(bad,)], "value string")
    with pytest.raises(Exception):
        parse_delimited(lines, SCHEMA).collect()


def test_lenient_parsing_gives_nulls(spark):
    lines = spark.createDataFrame([("x\tpen",)], "value string")
    assert [tuple(r) for r in parse_delimited(lines, SCHEMA, strict=False).collect()] == [(None, "pen", None)]


def test_trailing_empty_field_kept_on_request(spark):
    lines = spark.createDataFrame([("1\tpen\t",)], "value string")
    schema = [("id", "int"), ("name", "string"), ("note", "string")]
    assert [tuple(r) for r in parse_delimited(lines, schema, keep_trailing_empty=True).collect()] == [(1, "pen", "")]
    with pytest.raises(Exception):
        parse_delimited(lines, schema).collect()


def test_read_lines_and_delimited_from_folder(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("1 a 1.5\n2 b 2\n")
    (folder / "_hidden").write_text("not data\n")
    assert read_lines(spark, str(folder)).count() == 2
    got = sorted(tuple(r) for r in read_delimited(spark, str(folder), SCHEMA, sep=" ").collect())
    assert got == [(1, "a", 1.5), (2, "b", 2.0)]
