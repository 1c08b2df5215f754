from math import inf, nan
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.operators.csv_lines import (
    infer_file_types,
    mismatched_headers,
    parse_lines,
)
from fitwright.sources import merged_table, weights
from fitwright.sources import tables as sources
from fitwright.sources.csv_files import read_csv, write_csv
from fitwright.sources.csv_records import read_csv_in_splits
from fitwright.sources.merged_table import MergedTable
from fitwright.sources.sample_matrices import read_labeled
from fitwright.sources.small_tables import to_struct_type, collect_at_most
from fitwright.sources.workspace import ResultFolder, get_checkpoint_dir
from tests.support import collect_sorted_rows, settings_of


def write_csv_file(directory, text: str) -> str:
    (directory / "input.csv").write_bytes(text.encode())
    return str(directory / "input.csv")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("a ,\"\\\n\r\t#'\x00é\U0001d518", min_size=1),
            st.floats(allow_nan=False, allow_infinity=False),
        ),
        max_size=40,
    )
)
def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path_factory, values):
    rows = [(text, number, text) for text, number in values]
    df = spark.createDataFrame(rows, "first string, x double, last string")
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(df, path)
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )


def test_single_column_csv_round_trips_missing_values_as_null(spark, tmp_path):
    df = spark.createDataFrame([(None,), (nan,), (inf,), (1.5,)], "x double")
    for _ in range(2):
        write_csv(df, str(tmp_path / "table"))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "table"), df.schema)) == [
        (None,)
    ] * 3 + [(1.5,)]


@pytest.mark.parametrize("multiline", [True, False])
def test_schema_inference_ignores_null_tokens(spark, tmp_path, multiline):
    text = "\ufeffn,x.y,flag,text,none\r\n1,1,True,318,\r\nNA,2.5e1,false,van,N/A\r\n"
    df = read_csv(spark, write_csv_file(tmp_path, text), multiline=multiline)
    assert df.columns == ["n", "x.y", "flag", "text", "none"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert collect_sorted_rows(df) == [
        (None, 25.0, False, "van", None),
        (1, 1.0, True, "318", None),
    ]


def test_schema_inference_is_lossless(spark, tmp_path):
    columns = {
        "seats": ["12D", "12F", "3d"],
        "ids": [f"{10**19 + n}" for n in range(3)],
        "mixed": [str(2**63), "1.5", "2"],
        "padded": [" 1", "2", "3"],
        "words": ["Infinity", "0x1p3", "1"],
        "flags": ["true", "1", "0"],
        "whole": ["+5", str(-(2**63)), str(2**63 - 1)],
        "real": [".5", "5.", "-1E+3"],
    }
    lines = map(",".join, [columns, *zip(*columns.values(), strict=True)])
    actual = (
        read_csv(spark, write_csv_file(tmp_path, "\n".join(lines)))
        .toArrow()
        .to_pydict()
    )
    assert actual == columns | {
        "whole": [5, -(2**63), 2**63 - 1],
        "real": [0.5, 5.0, -1000.0],
    }
    with pytest.raises(Exception, match="column x expects double but holds 12D"):
        read_csv(spark, write_csv_file(tmp_path, "x\n12D\n"), "x double").collect()


def test_read_table_parses_multiline_csv_and_stages_it_as_parquet(spark, tmp_path):
    text = 'day_id,outlook,temperature,humidity,wind,decision\n1,"Sun\nand ""rain""",a,b,c,No\n'
    days_df = sources.read_table(spark, write_csv_file(tmp_path, text), "market_days")
    assert collect_sorted_rows(days_df, "day_id", "outlook") == [(1, 'Sun\nand "rain"')]
    assert all(file.endswith(".parquet") for file in days_df.inputFiles())
    with settings_of(spark, {sources.MULTILINE_SETTING: "false"}):
        with pytest.raises(Exception, match="MALFORMED"):
            sources.read_table(spark, write_csv_file(tmp_path, text), "market_days")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_handles_split_boundaries_inside_quoted_fields(
    spark, tmp_path, line_end
):
    rng = np.random.default_rng(0)
    texts = ["x" + "".join(rng.choice([*'ab ,"\n\n\ré'], n % 30)) for n in range(800)]
    rows = [(n, text, texts[-n]) for n, text in enumerate([*texts, "long\n" * 2000])]
    lines = [
        ",".join('"' + str(field).replace('"', '""') + '"' for field in row)
        for row in rows
    ]
    content = line_end.join(["\ufeffn,a,b", *lines, ""])
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        path = write_csv_file(tmp_path, content)
        assert read_csv_in_splits(spark, path, ["n", "a", "b"]).count() == len(rows)
        assert collect_sorted_rows(sources.parse_csv(spark, path)) == rows
        path = write_csv_file(tmp_path, f'{content}801,5" disk,c{line_end}')
        assert collect_sorted_rows(sources.parse_csv(spark, path))[-1] == (
            801,
            '5" disk',
            "c",
        )


def test_csv_without_multiline_fields_is_read_in_multiple_partitions(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b\n" + '1,"x,""y"""\n' * 5000)
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 5 and df.count() == 5000


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("b,a\n1,2\n", "header does not conform"),
        ("a,b\n1,x\n", "column b expects int but holds x"),
        ("a,b\n1,2,3\n", "MALFORMED"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, write_csv_file(tmp_path, text), "a int, b int").collect()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    unrelated_file = tmp_path / "data/notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    results = ResultFolder(spark, str(tmp_path))
    for write in (results.write, results.write_csv):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write("data", spark.range(1))
    assert unrelated_file.read_text() == "keep"


def test_parse_lines_assigns_status_and_reason(spark):
    # The malformed lines are synthetic test data.
    raw_lines = ["\ufeffn,t\r", '1,"a,b"\r', "", None, '1,"a', "1", "x,a", "NA,"]
    rows = [("a.csv", line_no, text) for line_no, text in enumerate(raw_lines, start=1)]
    rows += [("b.csv", 1, "t,n"), ("c.csv", 1, None)]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, raw_line string"
    )
    parsed_df = parse_lines(
        lines_df.filter("file_name = 'a.csv'"), to_struct_type("n bigint, t string")
    )
    assert collect_sorted_rows(parsed_df, "line_no", "status", "reason", "n", "t") == [
        (1, "skipped", "header", None, None),
        (2, "accepted", None, 1, "a,b"),
        (3, "skipped", "blank", None, None),
        (4, "skipped", "blank", None, None),
        (5, "rejected", "broken_quoting", None, None),
        (6, "rejected", "wrong_field_count", None, None),
        (7, "rejected", "bad_n", None, None),
        (8, "accepted", None, None, None),
    ]
    assert collect_sorted_rows(mismatched_headers(lines_df, ["n", "t"])) == [
        ("b.csv", "t,n"),
        ("c.csv", None),
    ]


def test_types_are_inferred_per_file_from_all_well_formed_records(spark):
    files = {"a": ["n,t", "1,TRUE", "NA,false", "cut off"], "b": ["n,t", "1,", "2.5,"]}
    files["c"] = ["n,t", "12D,true", "7,1"]
    rows = [
        (name, n, text)
        for name, raw_lines in files.items()
        for n, text in enumerate(raw_lines, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, raw_line string"
    )
    assert collect_sorted_rows(infer_file_types(lines_df, ["n", "t"])) == [
        ("a", 1, "n", "bigint", 2, 1),
        ("a", 2, "t", "boolean", 2, 0),
        ("b", 1, "n", "double", 2, 0),
        ("b", 2, "t", "double", 2, 2),
        ("c", 1, "n", "string", 2, 0),
        ("c", 2, "t", "string", 2, 0),
    ]


def test_source_can_be_table_path_or_parent_directory(spark, tiny_tables, tmp_path):
    path = f"{tiny_tables}/flowers.parquet"
    assert sources.resolve_table_path(spark, tiny_tables, "flowers") == path
    assert sources.resolve_table_path(spark, path, "flowers") == path
    assert sources.read_code_list(spark, path, "species").count() == 3
    with pytest.raises(FileNotFoundError):
        sources.read_table(spark, str(tmp_path), "flowers")


def test_read_labeled_separates_categorical_and_numeric_features(spark, tmp_path):
    samples_df = spark.createDataFrame(
        [([3.0, 1.0, 0.5], 2)], "features array<float>, label int"
    )
    samples_df.write.parquet(str(tmp_path / "samples"))
    labeled_df = read_labeled(spark, str(tmp_path / "samples"), 2)
    assert collect_sorted_rows(labeled_df) == [(2, [3, 1], [0.5])]


def test_weights_round_trip_and_oversized_models_are_rejected(
    spark, tmp_path, monkeypatch
):
    tensor = np.arange(6, dtype=np.float32).reshape(3, 2)
    weights_df = weights.build_weights_table(spark, "m", {"t": tensor})
    saved_df = ResultFolder(spark, str(tmp_path)).write("weights", weights_df)
    np.testing.assert_array_equal(weights.load_weights(saved_df, "m")["t"], tensor)
    assert collect_sorted_rows(
        weights.build_embedding_table(saved_df, "m", "t")
    ) == list(enumerate(tensor.tolist()))
    with pytest.raises(KeyError):
        weights.load_weights(saved_df, "other")
    monkeypatch.setattr(weights, "MAX_WEIGHTS", 5)
    with pytest.raises(ValueError, match="may have 5 weights"):
        weights.load_weights(saved_df, "m")


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        collect_at_most(spark.range(4), 3, "classes")


def mock_cluster_session(conf: dict, checkpoint_dirs: list) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}, checkpoint_dirs))
    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "/shared"}, checkpoint_dirs)
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]


class TestMergedTable:
    SCHEMA = "key int, version int, note string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return MergedTable(
            spark, str(tmp_path / "t"), self.SCHEMA, ["key"], ["version"]
        )

    def merge(self, table, batch_id, *rows):
        table.merge(table.spark.createDataFrame(list(rows), self.SCHEMA), batch_id)

    def test_upsert_keeps_latest_version_regardless_of_arrival_order(self, table):
        assert table.read().count() == 0
        self.merge(table, "first", (1, 2, "a"), (2, 1, "b"))
        self.merge(table, "empty")
        self.merge(table, "second", (1, 1, "late"), (2, 2, None), (3, 1, "c"))
        assert collect_sorted_rows(table.read()) == [
            (1, 2, "a"),
            (2, 2, None),
            (3, 1, "c"),
        ]

    def test_already_merged_batch_is_skipped(self, table):
        self.merge(table, "first", (1, 1, "a"), (2, 1, "b"))
        self.merge(table, "second", (3, 1, "c"))
        self.merge(table, "second", (4, 1, "ignored, as this delivery is known"))
        assert collect_sorted_rows(table.read(), "key") == [(1,), (2,), (3,)]

    def test_merge_limits_write_amplification(self, table, tmp_path):
        def merge_and_count_written(version, start_key, n_rows):
            keys_df = table.spark.range(start_key, start_key + n_rows).selectExpr(
                "int(id) key"
            )
            table.merge(
                keys_df.selectExpr("key", f"{version} version", "'' note"), str(version)
            )
            latest_dir = max(tmp_path.glob("t/merge-*"))
            return sum(
                pq.read_metadata(file).num_rows for file in latest_dir.glob("*.parquet")
            )

        assert merge_and_count_written(0, 0, 100_000) == 100_000
        rows_written = [merge_and_count_written(n, 1000 * n, 100) for n in range(1, 9)]
        assert rows_written == [100, 200, 300, 100, 500, 100, 200, 800]
        assert (
            len(list(tmp_path.glob("t/merge-*"))) - len(table.superseded_folders()) == 2
        )
        expected_counts = {0: 99_200} | dict.fromkeys(range(1, 9), 100)
        assert (
            dict(table.read().groupBy("version").count().collect()) == expected_counts
        )
        assert (
            merge_and_count_written(9, 50_000, 60_000)
            == table.read().count()
            == 110_000
        )

    def test_uncommitted_merge_is_not_visible_and_can_be_retried(
        self, table, monkeypatch
    ):
        self.merge(table, "first", (1, 1, "old"))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                merged_table, "publish_text", Mock(side_effect=InterruptedError)
            )
            self.merge(table, "second", (1, 2, "new"))
        assert collect_sorted_rows(table.read()) == [
            (1, 1, "old")
        ] and not table.has_merged("second")
        self.merge(table, "second", (1, 2, "new"))
        assert collect_sorted_rows(table.read()) == [(1, 2, "new")]
