"""Tests for file sources and sinks on a real filesystem, using synthetic valid and corrupt data."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import size, spark_partition_id

from haulbook.jobs.imports import import_csv_files
from haulbook.session import overridden
from haulbook.sinks import large_files
from haulbook.sinks.files import make_text_encoder, write_csv_files, write_text_files
from haulbook.sources import csv_files
from haulbook.sources.csv_files import PIECE_BYTES_SETTING, read_csv_files
from haulbook.sources.csv_records import one_column_lines
from haulbook.sources.files import list_files
from haulbook.workspace import get_shared_folder
from tests.support import create_df, rows


def test_list_files_includes_empty_and_hidden_files_but_not_folders(spark, tmp_path):
    root = tmp_path / "załącznik 100%"
    (root / "old").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".c", "old/d.csv"):
        (root / name).touch()
    assert rows(list_files(spark, str(root)), "path") == [
        (".c",),
        ("_b.csv",),
        ("a.csv",),
    ]
    nested_df = list_files(spark, str(root), depth=1)
    assert rows(nested_df, "path", "size", "file_name") == [("old/d.csv", 0, "d.csv")]
    assert list_files(spark, str(root), depth=None).count() == 4
    assert rows(list_files(spark, str(root / "absent"))) == []


@pytest.mark.parametrize("piece_bytes", [1, 13, 200, 10_000])
def test_csv_read_is_independent_of_split_size(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    records = [
        "żółw",
        'a"b',
        '"x\ny"',
        '"\n""\n\r\n"""',
        '"1,5"',
        "",
        '""',
        '"a\n"',
        "z" * 40,
    ]
    expected = []
    for name, line_endings in (("mixed", ["\n", "\r\n"]), ("old", ["\r"])):
        text = (
            "".join(rng.choice(records) + rng.choice(line_endings) for _ in range(80))
            + "end"
        )
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
        fields = [
            row[0] for row in csv.reader(io.StringIO(text, newline="")) if any(row)
        ]
        expected += [(name, line_no, line) for line_no, line in enumerate(fields)]

    with overridden(spark, {PIECE_BYTES_SETTING: str(piece_bytes)}):
        splits_df = read_csv_files(list_files(spark, str(tmp_path)), str(tmp_path))
    assert (
        rows(one_column_lines(splits_df, header=False), "path", "line_no", "line")
        == expected
    )
    split_counts = rows(
        splits_df.filter(size("records") > 0).groupBy("path").count(), "count"
    )
    assert [n_splits > 1 for (n_splits,) in split_counts] == [piece_bytes < 10_000] * 2


def test_unreadable_files_are_reported_and_produce_no_lines(
    spark, tmp_path, as_if_huge
):
    files = {
        "good.csv": (b'title\n"Razem 1,5"\n', None),
        "comma.csv": (b"title\n" * 50 + b"Razem 1,5\n", "too_many_fields"),
        "cut.csv": (b"title\n" * 50 + b'"Razem\n1', "bad_quoting"),
        "empty.csv": (b"", "no_header"),
        "blank.csv": (b" \n" * 200, "no_header"),
        "latin.csv": ("tytuł\nżółw".encode("cp1250"), "not_utf8"),
        "notes.txt": (b"title\nline", "not_csv"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    lines_df, status_df = import_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(lines_df, "line_no", "line") == [(0, "Razem 1,5")]
    assert dict(rows(status_df, "file_name", "reason")) == {
        n: reason for n, (_, reason) in files.items()
    }


def test_unclosed_quote_does_not_read_rest_of_file_in_one_task(
    spark, tmp_path, as_if_huge, monkeypatch
):
    (tmp_path / "cut.csv").write_text("title\n" * 50 + '"' + "Razem\n" * 1000)
    original_read = csv_files.read_line_ranges
    requested_ranges = []
    monkeypatch.setattr(
        csv_files,
        "read_line_ranges",
        lambda *args: requested_ranges.append(args[0]) or original_read(*args),
    )
    splits_df = read_csv_files(list_files(spark, str(tmp_path)), str(tmp_path))
    assert rows(splits_df.filter("reason IS NOT NULL"), "reason") == [("bad_quoting",)]
    assert all(
        stop - start < 200
        for start, stop in rows(requested_ranges[-1], "start", "stop")
    )


def test_wide_files_are_padded_with_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_text("," * 14 + '\nx,,"1,5"\n' + "," * 14 + "z")
    lines_df, _ = import_csv_files(
        spark, str(tmp_path), str(tmp_path / "out"), wide=True
    )
    expected = [(0, "x", None, "1,5", None), (1, None, None, None, "z")]
    assert rows(lines_df, "line_no", "col_a", "col_b", "col_c", "col_o") == expected


def test_write_text_files_is_idempotent_on_task_retry(spark, tmp_path):
    data = [("a/x", 2, "ż"), ("a/x", 1, "1"), ("y", 1, "")]
    chunks_df = create_df(spark, "path string, at int, text string", data)
    manifest = write_text_files(chunks_df, str(tmp_path), ["at"])
    assert rows(manifest) == rows(manifest) == [("a/x", 3), ("y", 0)]
    written = {
        path.name: path.read_text("utf-8")
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written == {"x": "1ż", "y": ""}


def test_skewed_file_is_sorted_across_tasks(spark, tmp_path, as_if_huge, monkeypatch):
    monkeypatch.setattr(large_files, "COPY_BYTES", 1001)
    chunks_df = spark.range(9000).selectExpr(
        "if(id < 8990, 'hot', string(id)) AS path",
        "id % 2 AS section",
        "-id AS at",
        "concat(id, 'ż') AS text",
    )
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_spools = set(shared_folder.glob("spools-*/*"))
    manifest = large_files.write_large_files(
        chunks_df, str(tmp_path), ["at"], make_text_encoder("<", ">")
    )
    assert rows(manifest) == sorted(
        (file.name, file.stat().st_size) for file in tmp_path.iterdir()
    )

    expected_ids = [*range(8988, -1, -2), *range(8989, 0, -2)]
    assert (tmp_path / "hot").read_text("utf-8") == "<" + "".join(
        f"{n}ż" for n in expected_ids
    ) + ">"
    assert (tmp_path / "8999").read_text("utf-8") == "<8999ż>"
    bytes_per_task = [
        spool.stat().st_size
        for spool in set(shared_folder.glob("spools-*/*")) - existing_spools
    ]
    assert max(bytes_per_task) < sum(bytes_per_task) / 2


def test_file_writes_use_all_shuffle_partitions_despite_tiny_extents(spark, tmp_path):
    chunks_df = spark.range(200).selectExpr("string(id) AS path", "'x' AS text")
    manifest = large_files.write_large_files(
        chunks_df, str(tmp_path), [], make_text_encoder()
    )
    partition_ids = set(rows(manifest.select(spark_partition_id())))
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rejects_range_spanning_multiple_partitions(spark, tmp_path):
    chunks_df = spark.range(4, numPartitions=2).selectExpr(
        "'a' AS path", "'' AS range_label", "0 AS range_no", "id", "string(id) AS text"
    )
    with pytest.raises(PythonException, match="one partition"):
        large_files.write_large_files(
            chunks_df, str(tmp_path), ["id"], make_text_encoder()
        ).collect()
    assert not (tmp_path / "a").exists()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\rb",
        "a\nb",
        '"',
        'a"b',
        "1,5",
        " a ",
        "\t",
        "#",
        "\\",
        '\\"',
        "007",
        "ż",
    ]
    data = [("a.csv", position, text, text) for position, text in enumerate(texts)]
    df = create_df(spark, "path string, at int, x string, y string", data)
    write_csv_files(df, str(tmp_path), ["x", "y"], ["at"]).collect()
    with (tmp_path / "a.csv").open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["x", "y"], *([text, text] for text in texts)]


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    chunks_df = create_df(spark, "path string, text string", [("../x", "")])
    with pytest.raises(PythonException, match="not a plain path"):
        write_text_files(chunks_df, str(tmp_path / "out")).collect()
    assert not (tmp_path / "x").exists()
