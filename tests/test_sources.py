"""Tests for readers, writers and versioned tables. The malformed CSV lines are synthetic."""

import itertools
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from reelmine import filesystem
from reelmine.sources import lines, readers, writers
from reelmine.sources.versioned import VersionedTable
from tests.support.comparison import to_dict, to_sorted_rows
from tests.support.frames import create_df, read_parts


def write_csv_file(tmp_path, text: str) -> str:
    path = tmp_path / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_ratings_are_read_by_position_and_all_headers_are_dropped(spark, tmp_path):
    header = "userId,movieId,rating,timestamp\r\n"
    path = write_csv_file(
        tmp_path, f"{header}1,2,3.5,60\r\n{header} 4 , 7000000000000,5\r\n6,7,1,,x\r\n"
    )
    assert to_sorted_rows(readers.read_ratings(spark, path)) == [
        (1, 2, 3.5, datetime(1970, 1, 1, 0, 1, tzinfo=UTC)),
        (4, 7000000000000, 5.0, None),
        (6, 7, 1.0, None),
    ]
    assert to_sorted_rows(readers.read_pairs(spark, path)) == [
        (1, 2),
        (4, 7000000000000),
        (6, 7),
    ]


def test_repeated_header_is_safe_under_predicate_pushdown(spark, tmp_path):
    ratings_df = readers.read_ratings(
        spark, write_csv_file(tmp_path, "userId,movieId,rating\n1,2,3\n" * 2)
    )
    joined_df = ratings_df.where("rating > 0").join(
        spark.range(3).toDF("movie_id"), "movie_id"
    )
    assert joined_df.count() == 2


def test_read_pairs_accepts_custom_header_names(spark, tmp_path):
    assert to_sorted_rows(
        readers.read_pairs(spark, write_csv_file(tmp_path, "who,what\n1,2\n"))
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "line",
    ["guest,2,3", "1,2.5,3", "1,2,", "1,2,NaN", "1,2,3,noon", "1,2,4f", "1,2,0x1p2"],
)
def test_read_ratings_rejects_unparsable_numbers(spark, tmp_path, line):
    ratings_df = readers.read_ratings(
        spark, write_csv_file(tmp_path, f"userId,movieId,rating\n{line}\n")
    )
    with pytest.raises(SparkRuntimeException, match="unparsable"):
        ratings_df.collect()


def test_parquet_is_detected_without_extension_and_columns_are_validated(
    spark, tmp_path
):
    writers.write_parquet(
        create_df(spark, [(1, 2)], "user_id long, movie_id long"), f"{tmp_path}/t"
    )
    assert to_sorted_rows(readers.read_pairs(spark, f"{tmp_path}/t")) == [(1, 2)]
    with pytest.raises(ValueError, match=r"lacks the columns \['rating'\]"):
        readers.read_ratings(spark, f"{tmp_path}/t")


def test_read_tags_with_and_without_quoting(spark, tmp_path):
    path = write_csv_file(
        tmp_path, 'userId,movieId,tag\n1,2,"epic, ""big""",5\n,3,café,5\n1,4,,5\n'
    )
    assert to_dict(readers.read_tags(spark, path)) == {
        2: 'epic, "big"',
        3: "café",
        4: "",
    }
    unquoted_df = readers.read_tags(spark, path, quoted=False, ascii_fold=True)
    assert to_dict(unquoted_df) == {2: '"epic', 3: "caf?", 4: ""}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "a",
        "\ufeff",
        "\U0001f37f",
    ]
    char_sequences = (
        itertools.product(special_chars, repeat=length) for length in range(4)
    )
    texts = [None, "null", "\\N", *map("".join, itertools.chain(*char_sequences))]
    rows = [(None, number, text, None) for number, text in enumerate(texts)]
    schema = "first bigint, number bigint, text string, last bigint"
    path = f"{tmp_path}/out"
    writers.write_csv(
        create_df(spark, rows, schema), path, ["number"], header=["a", "b", "c", "d"]
    )
    assert to_sorted_rows(readers.read_written_csv(spark, path, schema)) == rows


def test_output_is_sorted_across_part_files_and_overwrites_previous_run(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pairs_df = spark.range(40).selectExpr(
        "(39 - id) DIV 2 AS a", "id % 2 AS b", "0.5D AS score"
    )
    output = tmp_path / "new" / "folder"
    writers.write_scored_pairs(pairs_df, str(output), "similarity")
    assert len(list(output.glob("part-*"))) > 1
    assert read_parts(output) == "".join(
        f"{a}, {b}, 0.5\n" for a in range(20) for b in range(2)
    )
    writers.write_scored_pairs(pairs_df.where("a = 3"), str(output), "betweenness")
    assert read_parts(output) == "(3,0,0.5)\n(3,1,0.5)\n"


def test_unrelated_files_are_never_overwritten(spark, tmp_path):
    path = write_csv_file(tmp_path, "precious")
    spark.range(1).write.parquet(f"{tmp_path}/table")
    for output in (path, str(tmp_path), f"{tmp_path}/table"):
        with pytest.raises(FileExistsError):
            writers.write_parquet(spark.range(1), output)
    assert (tmp_path / "input.csv").read_text() == "precious"


def test_itemsets_are_sorted_numerically(spark, tmp_path):
    itemsets_df = create_df(
        spark, [([2, 10],), ([10],), ([2, 9],), ([9],)], "items array<bigint>"
    )
    writers.write_itemsets(itemsets_df, f"{tmp_path}/out")
    assert read_parts(tmp_path / "out") == "(9), (10)\n\n(2, 9), (2, 10)\n"


def test_chunked_itemset_lines_are_written_intact(spark, shrink, tmp_path):
    shrink(LINE_ENTRIES=2)
    itemsets = [*([n] for n in range(5)), *([0, n] for n in (1, 2, 3)), [0, 1, 2]]
    writers.write_itemsets(
        create_df(spark, zip(itemsets), "items array<bigint>"), f"{tmp_path}/out"
    )
    expected = "(0), (1), (2), (3), (4)\n\n(0, 1), (0, 2), (0, 3)\n\n(0, 1, 2)\n"
    assert read_parts(tmp_path / "out") == expected


@pytest.mark.parametrize(
    ("write", "columns", "short", "long"),
    [
        (
            writers.write_communities,
            ["id", "id DIV 9 AS community"],
            "[0]\n",
            "[0,1,2]\n",
        ),
        (writers.write_itemsets, ["array(id) AS items"], "(0)\n", "(0), (1), (2)\n"),
    ],
    ids=["communities", "itemsets"],
)
def test_report_with_two_writes_is_committed_once(
    spark, shrink, tmp_path, monkeypatch, write, columns, short, long
):
    shrink(LINE_ENTRIES=2)
    output = tmp_path / "out"
    original_write_text = DataFrameWriter.text

    def write_report(num_rows: int) -> None:
        write(spark.range(num_rows).selectExpr(*columns), str(output))

    def fail_on_second_write(writer, path, **options):
        if options:
            raise InterruptedError
        original_write_text(writer, path)

    write_report(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "text", fail_on_second_write)
        write_report(3)
    assert read_parts(output) == short and (output / "_SUCCESS").exists()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            filesystem.UniqueDirectory,
            "move_parts",
            mock.Mock(side_effect=InterruptedError),
        )
        write_report(3)
    assert not (output / "_SUCCESS").exists()

    write_report(3)
    assert read_parts(output) == long and (output / "_SUCCESS").exists()
    assert [entry.name for entry in tmp_path.iterdir() if entry.is_dir()] == ["out"]


def test_job_interrupted_after_write_can_be_rerun(spark, tmp_path, monkeypatch):
    output = tmp_path / "out"
    original_write_file = filesystem.write_file

    def fail_on_marker_write(session, path, *content):
        if path.startswith(f"{output}/"):
            raise InterruptedError
        original_write_file(session, path, *content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_file", fail_on_marker_write)
        writers.write_parquet(spark.range(1), str(output))
    assert writers.write_parquet(spark.range(2), str(output)).count() == 2

    output.rename(tmp_path / "archived")
    spark.range(1).write.parquet(str(output))
    with pytest.raises(FileExistsError):
        writers.write_parquet(spark.range(2), str(output))


def test_line_ids_are_unique_across_separately_read_files(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("x\ny\n")
    file_rows = [
        to_sorted_rows(lines.read_numbered_lines(spark, f"{tmp_path}/{name}"))
        for name in "ab"
    ]
    assert len({line_id for rows in file_rows for line_id, *_ in rows}) == 4
    assert to_sorted_rows(
        lines.read_numbered_lines(spark, str(tmp_path))
    ) == to_sorted_rows(file_rows[0] + file_rows[1])


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 1}
    )
    for name, count in (("a.csv", 90), ("b.csv", 4)):
        (tmp_path / name).write_bytes(
            "".join(f"{n + 1}\r\n" for n in range(count)).encode()
        )
    numbered_lines = to_sorted_rows(lines.read_numbered_lines(spark, str(tmp_path)))
    assert len({line_id for line_id, *_ in numbered_lines}) == 94
    assert all(text == f"{line_no}\r" for *_, line_no, text in numbered_lines)


def test_versioned_table_retains_history_and_ignores_uncommitted_versions(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "k bigint, n bigint", ["k"], snapshot_every=3
    )
    assert (table.next_version(), to_sorted_rows(table.read())) == (0, [])
    for version in range(4):
        table.accumulate(
            version, create_df(spark, [(0, 1), (version + 1, 10)], table.schema)
        )
    assert (tmp_path / "snapshots" / "0000000002").exists()
    assert to_dict(table.read()) == {0: 4, 1: 10, 2: 10, 3: 10, 4: 10}
    assert to_dict(table.read(before=2)) == {0: 2, 1: 10, 2: 10}

    (tmp_path / "changes" / "0000000003" / "_SUCCESS").unlink()
    assert (table.next_version(), to_dict(table.read())[0]) == (3, 3)
    table.accumulate(3, create_df(spark, [(0, 1)], table.schema))
    assert to_dict(table.read()) == {0: 4, 1: 10, 2: 10, 3: 10}


def test_write_parquet_rejects_overwriting_its_source(spark, tmp_path):
    path = f"{tmp_path}/my model é"
    source_df = writers.write_parquet(spark.range(3), f"{path}2")
    with pytest.raises(ValueError, match="read from it"):
        writers.write_parquet(source_df.where("id > 0"), f"{path}2/")
    assert to_sorted_rows(writers.write_parquet(source_df, path)) == [(0,), (1,), (2,)]
