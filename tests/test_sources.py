"""CSV uploads, semicolon meter logs and the CSV sink."""

import os
import zipfile

import pytest

from wattframe import session
from wattframe.sources import csv_io, zipped
from wattframe.sources import meter_log as ml
from wattframe.sources.tables import write_result


def test_semicolon_log_is_read_as_text_and_parsed(spark, tmp_path):
    path = tmp_path / "log.csv"
    header = ";".join(f.name for f in ml.RAW_SCHEMA.fields)
    path.write_text(header + "\n"
                    "5;16/12/2006;17:24:00;4.216;0.418;234.84;18.4;0;1;17;North;1\n"
                    "5;16/12/2006;17:25:00;?;?;?;?;?;?;?;North;1\n"
                    "5;30/2/2007;17:26:00;1;1;1;1;1;1;1;North;2\n")
    raw = ml.read_csv_log(spark, str(path))
    parsed = sorted(ml.parse_readings(raw).collect(), key=lambda r: r.ts)
    assert len(parsed) == 2
    assert parsed[0].global_active_power == 4.216 and parsed[0].sub_metering_3 == 17.0
    assert parsed[1].global_active_power is None
    assert ml.quarantined(raw).count() == 1


def test_csv_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id int, s string, x double")
    out = str(tmp_path / "out.csv")
    csv_io.csv_sink(df, out)
    back = csv_io.csv_scan(spark, out, schema="id int, s string, x double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_scan_rejects_other_names(spark, tmp_path):
    with pytest.raises(ValueError):
        csv_io.csv_scan(spark, str(tmp_path / "upload.parquet"))


def test_basic_operators(spark):
    from wattframe.operators import basic
    df = spark.createDataFrame([("b", 2, 1.0), ("a", None, 2.0), ("c", 3, None), ("a", 4, 4.0)],
                               "k string, n int, x double")
    assert [r.k for r in basic.distinct_keys(df, "k").collect()] == ["a", "b", "c"]
    assert basic.filter_key(df, "k", "a").count() == 2
    assert basic.drop_incomplete(df, ["k", "n", "x"]).count() == 2
    assert basic.numeric_features(df, exclude=("n",)) == ["x"]
    assert [r.n for r in basic.preview(df, ["k", "n"], 2).collect()] == [None, 4]


def test_zipped_logs_are_read_in_parts(spark, tmp_path):
    # Made-up log whose columns are in another order, with an empty field, a blank line and a bad date.
    lines = [f"{k % 24:02}:00:00;7/3/2024;{k};" for k in range(zipped.BATCH_LINES + 5)]
    with zipfile.ZipFile(tmp_path / "m42.zip", "w") as archive:
        archive.writestr("a.txt", "\n".join(["read_time;read_date;global_active_power;sub_metering_1", *lines, "", "x;31/2/2024;1;1"]))
        archive.writestr("empty.txt", "")
    rows = zipped.read_zipped_logs(spark, str(tmp_path)).collect()
    assert sorted(r.global_active_power for r in rows) == list(range(len(lines)))
    assert {(r.meter_id, r.sub_metering_1, r.sub_metering_2) for r in rows} == {(42, None, None)}


def test_one_archive_is_read_by_many_tasks(spark, tmp_path):
    sizes = [3, 400, 1, 1, 2, 900, 5]  # lines of the made-up members, of 10 bytes each
    with zipfile.ZipFile(tmp_path / "all.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("folder")
        for k, n in enumerate(sizes):
            archive.writestr(f"folder/{k}.txt", "a;b;c;d;e\n" + "".join(f"{k};{i:07}\n" for i in range(n)))
    (tmp_path / "notes.txt").write_text("not an archive")
    spark.dataSource.register(zipped.ZippedLines)
    for path in (tmp_path, tmp_path / "all.zip", f"file:{tmp_path}"):
        lines = spark.read.format("zipped_lines").option("task_bytes", 200).load(str(path))
        assert lines.rdd.getNumPartitions() == 5  # each large member alone
        assert sorted(r.line for r in lines.collect()) == sorted(f"{k};{i:07}" for k, n in enumerate(sizes) for i in range(n))
        assert {(r.archive, r.header) for r in lines.collect()} == {("all.zip", "a;b;c;d;e")}


def test_folder_without_archives_has_no_rows(spark, tmp_path):
    assert zipped.read_zipped_logs(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="FileNotFoundError"):
        zipped.read_zipped_logs(spark, str(tmp_path / "missing")).count()


def test_results_of_two_folders_stay_apart(spark):
    one, two = (write_result(spark.range(n), folder, "apart") for n, folder in ((3, "/a"), (5, "/b")))
    assert (one.count(), two.count()) == (3, 5)


def test_scratch_tables_can_be_deleted(spark, monkeypatch):
    monkeypatch.setattr(session, "_scratch", [])  # tables of other tests stay
    df = session.materialize(spark.range(3), "gone")
    folder = os.path.dirname(df.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(folder)
    session.clear_scratch(spark)
    assert not os.path.exists(folder)
