"""Raw export files with titles, quotes and line breaks, read in splits of a few bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from paidlens import jobs
from paidlens.sources.exports import read_exports

PULLED = dt.datetime(2024, 1, 3, 5)
# made-up names with everything that makes CSV hard
NAMES = ['plain', 'with, comma', 'two\nlines', 'a "quoted" name', ' outer blanks ', 'back\\slash', 'ünï "\n\n" code', '\r\n', "", None]


def as_csv(rows):
    """NULL as an empty field, all else in quotes."""
    return "\n".join(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) for row in rows) + "\n"


@pytest.mark.parametrize("split", ["128m", "40"])
def test_records_keep_their_text_and_number(spark, tmp_path, split):
    rows = {f"{k}.csv": [("TITLE", None, None)] + [(NAMES[(n * (k + 3)) % 10], NAMES[n % 10], str(n)) for n in range(60)]
            for k in range(3)}
    for name, lines in rows.items():
        (tmp_path / name).write_bytes(as_csv(lines).encode())
    files = spark.createDataFrame([(name, "kind", PULLED) for name in rows] * 2, "file_name string, report string, pulled_at timestamp_ntz")
    usual = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = read_exports(spark, files, str(tmp_path), ["a", "b", "c"]).collect()
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (name, n, "kind", PULLED, *row) for name, lines in rows.items() for n, row in enumerate(lines, 1)]
    parsed = list(csv.reader(io.StringIO((tmp_path / "0.csv").read_bytes().decode(), newline="")))
    assert len(parsed) == 61  # another reader sees as many records


def test_stacked_and_preamble_files_become_spend_rows(spark, tmp_path):
    none = (None,) * 13
    shared = ("Shop", "Brand", "Core", "71", "61")
    google = [("REPORT (daily)", *none), ("Day", *["x"] * 13), ("2024-01-02", *shared, "Computers", "10", "2", "1.5", "1.00", "2500000", "GBP", None),
              ("2024-01-02", *shared, "Other", "0", "0", " --", "0", "0", "GBP", None), ("Total", *[" --"] * 13)]
    bing = [('"Report Name: daily"', *none)] * 9 + [("Day", *["x"] * 13), ("2024-01-02", *shared, "Computer", "5", "1", "2.0", "1.7", "3.25", "USD", "0.5"),
                                                    ("2024-01-02", *shared, "Computer", "5", "1", "2.0", "1", "3.25", "USD", None), ("footer", *none)]
    (tmp_path / "g.csv").write_text(as_csv(google))
    (tmp_path / "b.csv").write_text(as_csv(bing))
    files = spark.createDataFrame([("g.csv", "google_adgroup", PULLED), ("b.csv", "bing_adgroup", PULLED)],
                                  "file_name string, report string, pulled_at timestamp_ntz")
    found = {(r["file_name"], r["line_no"]): r for r in jobs.ingest_exports(spark, files, str(tmp_path)).collect()}
    assert set(found) == {("g.csv", 3), ("b.csv", 11)}
    assert float(found["g.csv", 3]["cost"]) == 2.5 and found["g.csv", 3]["engine"] == "google"
    assert float(found["b.csv", 11]["conversions"]) == 1 and found["b.csv", 11]["engine"] == "bing"
    assert jobs.ingest_exports(spark, files.limit(0), str(tmp_path)).count() == 0
    (tmp_path / "g.csv").write_text(as_csv([(*google[2][:7], "ten", *google[2][8:])]))
    with pytest.raises(Exception, match="non-numeric impressions"):
        jobs.ingest_exports(spark, files, str(tmp_path)).count()


def test_files_in_folders_of_their_name_are_read_without_a_list(spark, tmp_path, monkeypatch):
    # made-up lines; names that look like numbers or need escapes in a folder's name stay as they are
    rows = {"007": [("2024", 'two\nlines', "a"), ("x", None, "")], "a=b: c.csv": [(NAMES[n], "y", str(n)) for n in range(9)]}
    lines = [(name, n, as_csv([row])[:-1]) for name, found in rows.items() for n, row in enumerate(found)]
    (spark.createDataFrame(lines, "file_name string, n int, value string").repartition("file_name").sortWithinPartitions("file_name", "n")
     .drop("n").write.partitionBy("file_name").text(f"{tmp_path}/exports"))
    files = spark.createDataFrame([(name, "kind", PULLED) for name in rows], "file_name string, report string, pulled_at timestamp_ntz")
    monkeypatch.setattr(type(files), "toLocalIterator", lambda *_: pytest.fail("names were listed one by one"))
    found = read_exports(spark, files, f"{tmp_path}/exports", ["a", "b", "c"], in_folders=True)
    plan = found.where("a is not null and b = 'y'")._jdf.queryExecution().optimizedPlan().toString()
    assert "from_csv" not in "".join(line for line in plan.splitlines() if "Filter" in line)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (name, n, "kind", PULLED, *row) for name, found in rows.items() for n, row in enumerate(found, 1)]
