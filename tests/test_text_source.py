"""Text files read back as numbered lines.

The landed lines of the dirty test copy are written out as plain text files
under a landing folder; reading them back must give exactly the original
rows, and parsing them must give what parsing the table gives.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from frames import differences
from tidemark.sources.landing import parse_feed
from tidemark.sources.sinks import show_stream
from tidemark.sources.text import read_lines


def _write_files(table, folder) -> None:
    frame = table.to_pandas().sort_values(["file_path", "line_no"])
    for path, group in frame.groupby("file_path"):
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write("".join(v + "\n" for v in group["value"]))


def test_landed_files_round_trip(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/odd/landing_lines.parquet")
    _write_files(table, str(tmp_path))
    lines = read_lines(spark, str(tmp_path / "landing"), root=str(tmp_path))
    actual = lines.toArrow()
    assert differences(actual, table.select(["file_path", "line_no", "value"])) == ""

    parsed_files, rejected_files = parse_feed(lines, "behavior")
    parsed_table, rejected_table = parse_feed(spark.read.parquet(f"{data_dir}/odd/landing_lines.parquet"),
                                              "behavior")
    assert differences(parsed_files.toArrow(), parsed_table.toArrow()) == ""
    assert differences(rejected_files.toArrow(), rejected_table.toArrow()) == ""


def test_line_endings_and_empty_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"x,1\r\n\r\ny,2")          # no final newline, one blank line
    (folder / "b.csv").write_bytes(b"")
    (folder / "c.csv").write_bytes(b"\n\n")
    rows = sorted(tuple(r) for r in read_lines(spark, str(folder), root=str(folder)).collect())
    assert rows == [("a.csv", 1, "x,1\r"), ("a.csv", 2, "\r"), ("a.csv", 3, "y,2"),
                    ("c.csv", 1, ""), ("c.csv", 2, "")]
    unnumbered = read_lines(spark, str(folder), root=str(folder), numbered=False)
    assert unnumbered.columns == ["file_path", "value"]
    assert unnumbered.count() == 5


def test_streamed_files_give_the_batch_lines(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/odd/landing_lines.parquet")
    _write_files(table, str(tmp_path / "in"))
    stream = read_lines(spark, str(tmp_path / "in" / "landing"), root=str(tmp_path / "in"),
                        streaming=True, max_files_per_trigger=1)
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "chk")).trigger(availableNow=True).start())
    query.awaitTermination(300)
    assert query.exception() is None
    assert query.lastProgress is not None
    streamed = spark.read.parquet(str(tmp_path / "out")).toArrow()
    assert differences(streamed, table.select(["file_path", "line_no", "value"])) == ""


def test_console_stream_prints_each_batch_under_its_label(spark, tmp_path, capfd):
    folder = tmp_path / "in"
    folder.mkdir()
    for i in range(2):
        (folder / f"part-{i}.csv").write_text(f"line-{i}\n")
    stream = read_lines(spark, str(folder), root=str(folder), streaming=True, max_files_per_trigger=1)
    query = show_stream(stream, str(tmp_path / "chk"), label="landed", available_now=True)
    query.awaitTermination(120)
    printed = capfd.readouterr().out
    assert "== landed batch 0" in printed and "== landed batch 1" in printed
    assert "line-0" in printed and "line-1" in printed
