"""Tests for CSV files and device exports. The malformed lines are synthetic."""

import csv
from datetime import datetime

import pytest

from tests import awkward_tables
from tests.comparison import assert_same_rows
from tests.series_builders import table
from tideloom.jobs import incremental, loads
from tideloom.sources import exports
from tideloom.sources.csv import read_csv, write_csv
from tideloom.sources.exports import METER_EXPORT, REQUEST_EXPORT
from tideloom.sources.tables import SCHEMAS
from tideloom.streaming.meters import DailyCoverage


def test_writes_standard_csv_with_empty_fields_for_missing_values(spark, tmp_path):
    df = table(
        spark,
        "text string, price double",
        [("", awkward_tables.NAN), (None, None), (' "a",\\\n', 1.5)],
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text().startswith("text,price\n,\n,\n")
    with file.open(newline="") as lines:
        assert list(csv.reader(lines))[-1] == [' "a",\\\n', "1.5"]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("start", ["", "\ufeff"])
def test_read_csv_resolves_columns_by_header(spark, tmp_path, start, ending):
    lines = ["Sold At,Extra,invoice", "2010-03-14 02:30:00,x,007", ",y,", ""]
    (tmp_path / "in.csv").write_bytes((start + ending.join(lines)).encode())
    df = read_csv(
        spark, str(tmp_path), "invoice string, ts timestamp_ntz", {"ts": "Sold At"}
    )
    assert [tuple(row) for row in df.collect()] == [
        ("007", datetime(2010, 3, 14, 2, 30)),
        (None, None),
    ]


def test_read_csv_raises_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "in.csv").write_text("quantity\nmany\n")
    with pytest.raises(ValueError, match="price"):
        read_csv(spark, str(tmp_path), "quantity bigint, price double")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "quantity bigint").collect()


@pytest.mark.parametrize(
    ("files", "layout", "load_table"),
    [
        (awkward_tables.request_files, REQUEST_EXPORT, loads.request_files_load),
        (awkward_tables.meter_files, METER_EXPORT, loads.meter_files_load),
    ],
    ids=["requests", "meters"],
)
def test_folder_load_matches_table_load(
    spark, awkward_dir, tmp_path, files, layout, load_table
):
    (tmp_path / "in").mkdir()
    for file_id, device_id, *_, text in files():
        (tmp_path / "in" / f"export for_{device_id}_{file_id}.txt").write_bytes(
            text.encode()
        )
    accepted = loads.load_folder(
        spark,
        str(tmp_path / "in"),
        layout.with_device("for_([0-9]+)"),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        accepted.drop("file_id"),
        load_table(spark, awkward_dir).drop("file_id"),
        tolerance=0,
    )


def test_rejected_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lb_1.csv").write_text(
        "timestamp,value\ncut\nnoon,1\n2024-03-01 00:00:00,x\n2024-03-01 00:00:00,1"
    )
    (tmp_path / "in/lb 2.csv").write_text("time,value\nlost,1")
    assert (
        loads.load_folder(
            spark, str(tmp_path / "in"), REQUEST_EXPORT, str(tmp_path / "out")
        ).count()
        == 1
    )
    rejected = exports.rejected_lines(spark.read.parquet(str(tmp_path / "out/lines")))
    quarantine = rejected.toPandas().sort_values("reason").drop(columns="file_id")
    assert quarantine.to_numpy().tolist() == [
        ["lb 2.csv", "bad_header", "lost,1"],
        ["lb_1.csv", "bad_shape", "cut"],
        ["lb_1.csv", "bad_time", "noon,1"],
        ["lb_1.csv", "bad_value", "2024-03-01 00:00:00,x"],
    ]


def test_large_file_is_split_across_partitions_without_losing_lines(
    spark, tmp_path, configure
):
    lines = [f"{i},2024-03-01 00:00:00" for i in range(25_000)]
    text = "\ufeff\r\nvalue,timestamp\r\n" + "\r\n".join(
        [*lines[:9], "value,timestamp", "", "stray", *lines[9:]]
    )
    (tmp_path / "lb_3.csv").write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", "64k")
    folder_lines_df = exports.read_export_lines(
        spark, str(tmp_path), REQUEST_EXPORT, large_file_bytes=1000
    )
    files = table(
        spark,
        SCHEMAS["request_files"],
        [(1, 3, "lb_3.csv", datetime(2024, 3, 2), text)],
    )
    for lines_df in (folder_lines_df, exports.split_files(files, REQUEST_EXPORT)):
        parsed = exports.parse_lines(lines_df, REQUEST_EXPORT)
        assert sorted(
            exports.accepted_rows(parsed, REQUEST_EXPORT).toPandas().requests
        ) == list(range(25_000))
        assert sorted(exports.rejected_lines(parsed).toPandas().line) == [
            "stray",
            "value,timestamp",
        ]
    assert folder_lines_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_parsed_rows_do_not_depend_on_large_file_threshold(spark, tmp_path, configure):
    header = "timestamp,value"
    line = "2024-03-01 00:00:00,1"
    bodies = [
        f"{header}\r\n{line}\n\ufeff{line}\n\r\n{header}\n{line}\r\r\n{line}",
        f"time,value\n{line}\ntime,value\ntime,value",
        f"\n\r\n{header}\né\r{line}\n",
        f"\ufeff{header}\n{line}",
        header,
        "\n",
    ]
    texts = [
        bom + body + ending
        for bom in ("", "\ufeff")
        for body in bodies
        for ending in ("", "\r", "\n", "\r\n")
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"lb_{i}.csv").write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", "100")
    configure("spark.sql.files.openCostInBytes", "1")
    files = table(
        spark,
        SCHEMAS["request_files"],
        [(n, n, f"lb_{n}.csv", None, text) for n, text in enumerate(texts)],
    )
    expected, *folder_results = (
        exports.parse_lines(lines, REQUEST_EXPORT)
        .drop("file_id", "received_at")
        .toArrow()
        for lines in (
            exports.split_files(files, REQUEST_EXPORT),
            *(
                exports.read_export_lines(spark, str(tmp_path), REQUEST_EXPORT, limit)
                for limit in (0, 10**9)
            ),
        )
    )
    for parsed in folder_results:
        assert_same_rows(parsed, expected)


def test_device_ids_are_extracted_from_full_path_without_collisions(spark, tmp_path):
    names = [
        "2024-03_meter_17.txt",
        "2024-03_meter_18.txt",
        "meter_19/power.txt",
        "meter_20/power.txt",
    ]
    for name in (*names, "2024-03_power.txt", "meter_2024-03.txt"):
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(
            "Date;Time;Global_active_power\n1/3/2024;0:00:00;1"
        )
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    assert sorted(
        loads.load_folder(spark, input_dir, METER_EXPORT, output_dir)
        .toPandas()
        .meter_id
    ) == [17, 18, 19, 20]
    rejected = exports.rejected_lines(
        spark.read.parquet(f"{output_dir}/lines")
    ).toPandas()
    assert rejected.reason.tolist() == ["unknown_device"] * 2
    with pytest.raises(Exception, match="names no device"):
        exports.read_exports(spark, input_dir, METER_EXPORT).collect()
    assert (
        exports.read_exports(spark, input_dir, METER_EXPORT.with_device(5))
        .toPandas()
        .meter_id.tolist()
        == [5] * 6
    )


def test_large_csv_is_split_across_partitions_unless_multiline(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    lines = "".join(f'{i},"say ""hi"", twice"\n' for i in range(5000))
    for name, last_field, is_split in (
        ("plain", '5" pipe', True),
        ("broken", '"two\nlines"', False),
    ):
        (tmp_path / name).write_text(
            f"quantity,description\n{lines}5000,{last_field}\n"
        )
        df = read_csv(
            spark, str(tmp_path / name), "quantity bigint, description string"
        )
        assert (df.rdd.getNumPartitions() > 5) == is_split
        assert sorted(map(tuple, df.collect())) == [
            *enumerate(['say "hi", twice'] * 5000 + [last_field.strip('"')])
        ]


def test_merges_and_streams_partition_large_export_and_parse_it_once(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    lines = "".join(f"1/3/2024;0:00:00;{i};{'x' * 9000}\n" for i in range(1000))
    (tmp_path / "in/meter_7 [a].txt").write_text(
        f"Date;Time;Global_active_power;Padding\n{lines}cut off"
    )
    original_parse = exports.parse_lines
    partition_counts = []
    n_parsed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    def parse_and_count(lines, layout):
        partition_counts.append(
            lines.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_parse(
            lines.mapInArrow(count_rows, lines.schema.toNullable()), layout
        )

    monkeypatch.setattr(exports, "parse_lines", parse_and_count)
    input_dir = str(tmp_path / "in")
    store = incremental.HourlyPowerStore(spark, f"{tmp_path}/store")
    coverage = DailyCoverage(spark, f"{tmp_path}/live")
    store.merge_folder(input_dir)
    coverage.follow(input_dir, "exports").awaitTermination()
    assert (
        loads.load_folder(spark, input_dir, METER_EXPORT, f"{tmp_path}/loaded").count()
        == 1000
    )
    assert min(partition_counts) > 1 and n_parsed.value == 3 * 1001
    assert store.read().first().n_readings == coverage.read().first().n_lines == 1000


def test_digest_depends_on_content_not_partitioning(spark, tmp_path, configure):
    lines = [f"line {i}" for i in range(300)]
    for name, file_lines in {
        "a": lines,
        "b": lines,
        "c": [lines[1], lines[0], *lines[2:]],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    expected = dict(exports.text_digests(spark, str(tmp_path)).collect())
    configure("spark.sql.files.maxPartitionBytes", "700")
    assert (
        dict(exports.text_digests(spark, str(tmp_path)).collect()) == expected
        and len(set(expected.values())) == 2
    )
