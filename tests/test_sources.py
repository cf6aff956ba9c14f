"""Readers over small files written here."""

import json

from sluice.sources.files import (
    read_inline_values,
    read_json_lines,
    read_numbered_lines,
    read_sequence,
    read_sql_query,
    read_text_lines,
)


def test_numbered_lines_keep_file_order_and_blanks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,x\n\n3,z\r\n")
    (tmp_path / "b.csv").write_text("only\n")
    rows = read_numbered_lines(spark, str(tmp_path)).collect()
    got = sorted((r.file_uri.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows)
    assert got == [("a.csv", 1, "1,x"), ("a.csv", 2, ""), ("a.csv", 3, "3,z"), ("b.csv", 1, "only")]
    assert all(r.arrived_at is not None for r in rows)
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path / "b.csv")).collect()) == ["only"]


def test_json_lines_sequence_inline_and_sql(spark, tmp_path):
    (tmp_path / "d.json").write_text("\n".join(json.dumps({"data": {"n": i}}) for i in range(3)))
    docs = read_json_lines(spark, str(tmp_path / "d.json"), "data struct<n: bigint>")
    assert sorted(r.data.n for r in docs.collect()) == [0, 1, 2]
    assert [r.id for r in read_sequence(spark, 5, 9, partitions=3).collect()] == [5, 6, 7, 8]
    inline = read_inline_values(spark, [(2,), (50,), (20,)], "value int")
    inline.createOrReplaceTempView("inline_values_for_test")
    assert read_sql_query(spark, "SELECT min(value) AS m FROM inline_values_for_test").first().m == 2
