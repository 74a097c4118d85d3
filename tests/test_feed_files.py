"""Numbering the lines of large feed files."""

from furrow.sources.feeds import numbered_lines


def test_a_file_of_some_megabytes_is_read_line_by_line(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.json").write_text("".join(f"{i:>99}\n" for i in range(1, 20_001)))
    lines = numbered_lines(spark, str(tmp_path), [f"{tmp_path}/a"])
    assert "monotonically_increasing_id" in lines._jdf.queryExecution().analyzed().toString()
    assert lines.count() == lines.where("line_no = bigint(trim(line))").count() == 20_000
