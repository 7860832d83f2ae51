"""Tests for reading and writing header, data and report files, and for the CLI.

The malformed headers, lines and reports in this module are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.samples import TENNIS_DOMAINS, TENNIS_LINES, TENNIS_TREE, format_header
from tests.support import (
    collect_sorted_rows,
    settings,
    subtrees_stay_small,
    create_df,
    create_string_df,
)
from treeframe import InvalidRowsError, Model, SchemaError
from treeframe.cli import main
from treeframe.jobs.files import train_from_files
from treeframe.sources.delimited import read_delimited
from treeframe.sources.headers import parse_headers, read_domains
from treeframe.sources.reports import parse_report_nodes, extract_report_bodies
from treeframe.sources.textfiles import (
    read_files,
    read_ordered_lines,
    write_ordered_lines,
)

BAD_LINES = ["Foggy,Hot,High,Weak,No", "Sunny,Hot,High,Weak, No", "Sunny", "", ""]


def write_tennis_files(folder: Path, lines=TENNIS_LINES, header=None) -> list[str]:
    (folder / "header.txt").write_text(
        format_header(TENNIS_DOMAINS) if header is None else header
    )
    (folder / "data.txt").write_text("\n".join(lines) + "\n")
    return [str(folder / name) for name in ("header.txt", "data.txt", "output")]


def read_part_files(folder) -> str:
    return "".join(part.read_text() for part in sorted(Path(folder).glob("part-*")))


def test_training_writes_report_and_quarantines_invalid_lines(
    spark, tmp_path, any_scale
):
    with subtrees_stay_small():
        run = train_from_files(
            spark, *write_tennis_files(tmp_path, BAD_LINES + TENNIS_LINES)
        )
    expected_report = ["---new tree---", "", *TENNIS_TREE, "", "---end tree---"]
    assert read_part_files(run.report_path).splitlines() == expected_report
    assert run.n_quarantined == len(BAD_LINES) and run.training_seconds > 0
    assert collect_sorted_rows(spark.read.parquet(run.quarantine_path)) == [
        ("data.txt", "", "blank", None, 2),
        ("data.txt", BAD_LINES[0], "undeclared", 0, 1),
        ("data.txt", "Sunny", "short", None, 1),
        ("data.txt", BAD_LINES[1], "undeclared", 4, 1),
    ]


def test_retraining_overwrites_report(spark, tmp_path):
    train_from_files(spark, *write_tennis_files(tmp_path))
    run = train_from_files(spark, *write_tennis_files(tmp_path, TENNIS_LINES[:2]))
    assert read_part_files(run.report_path) == "---new tree---\n\n\n---end tree---\n"


def test_strict_training_raises_with_summary_and_writes_no_output(spark, tmp_path):
    with pytest.raises(
        InvalidRowsError, match="5 invalid rows.*'Outlook' is 'Foggy' in 1"
    ):
        train_from_files(
            spark, *write_tennis_files(tmp_path, BAD_LINES + TENNIS_LINES), strict=True
        )
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("header", "message"),
    [("Class values: p\na: x\n", "class_not_last"), ("", "non-empty")],
)
def test_invalid_header_is_rejected_before_training(spark, tmp_path, header, message):
    with pytest.raises(SchemaError, match=message):
        train_from_files(spark, *write_tennis_files(tmp_path, header=header))
    assert not (tmp_path / "output").exists()


def test_parse_headers_reports_faults(spark):
    expected = {
        "a: x\na: y\nClass values: p": [],
        "": ["no_attribute", "no_class"],
        "a: x\nClass values:p": ["no_class"],
        "a: x\nClass values: p\nClass values: q": ["class_not_last"],
        "a\nClass values: p": ["no_values"],
        "a: x\nClass values: ,,": ["no_values"],
        "a: x y, xy\nClass values: p": ["repeated_value"],
    }
    files_df = create_string_df(
        spark, [(text, text) for text in expected], ["file_name", "file_text"]
    )
    assert (
        dict(collect_sorted_rows(parse_headers(files_df), "file_name", "faults"))
        == expected
    )


def test_reads_domains_from_file_or_directory(spark, tmp_path):
    cities_header = (
        "\ufeffName File: c\r\n city : New York, Rome,,: note\rClass values: p\tq, \n"
    )
    (tmp_path / "cities.txt").write_bytes(cities_header.encode())
    (tmp_path / "plain.txt").write_text("a:x\nClass values: p")
    (tmp_path / "unsound.txt").write_text("a: x")
    expected = [
        ("cities.txt", 0, 0, " city ", False, "NewYork"),
        ("cities.txt", 0, 1, " city ", False, "Rome"),
        ("cities.txt", 1, 0, None, True, "p\tq"),
        ("cities.txt", 1, 1, None, True, ""),
        ("plain.txt", 0, 0, "a", False, "x"),
        ("plain.txt", 1, 0, None, True, "p"),
    ]
    assert collect_sorted_rows(read_domains(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(read_domains(spark, str(tmp_path / "plain.txt")))
        == expected[4:]
    )


def test_data_lines_are_split_without_quoting_or_trimming(spark, tmp_path):
    (tmp_path / "data.txt").write_text('x,p,junk\n\n,,\n,p\n"a, b"\nx,,\n')
    assert collect_sorted_rows(read_delimited(spark, str(tmp_path), 1)) == [
        (0, None, None),
        (0, None, None),
        (1, "x", None),
        (2, "", "p"),
        (2, '"a', ' b"'),
        (3, "x", "p"),
    ]


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    rows = [
        (name, line_no, f"line {line_no % 97}")
        for name in ("007", "a/b")
        for line_no in range(1, 801)
    ]
    lines_df = create_df(spark, rows[::-1], "model string, line_no bigint, line string")
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": 1_000,
    }
    with settings(spark, small_partitions_conf):
        write_ordered_lines(lines_df, str(tmp_path), "model")
        assert len(list(tmp_path.glob("*/part-*"))) > 4
        assert (
            collect_sorted_rows(read_ordered_lines(spark, str(tmp_path), "model"))
            == rows
        )

    write_ordered_lines(
        lines_df.filter("model = '007' AND line_no = 1"), str(tmp_path), "model"
    )
    assert (
        collect_sorted_rows(read_ordered_lines(spark, str(tmp_path), "model"))
        == rows[:1] + rows[800:]
    )


def test_failed_write_preserves_previous_output_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    lines_df = create_df(spark, [(1, "old")], "line_no int, line string")
    write_ordered_lines(lines_df, str(tmp_path))
    failing_df = lines_df.selectExpr(
        "line_no", "if(line_no = 1, raise_error('broken'), line) AS line"
    )
    with pytest.raises(Exception, match="broken"):
        write_ordered_lines(failing_df, str(tmp_path))
    assert read_part_files(tmp_path) == "old\n"
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_report_round_trip_preserves_tree(spark, tmp_path):
    run = train_from_files(spark, *write_tennis_files(tmp_path))
    reports_df = extract_report_bodies(read_files(spark, run.report_path), timed=False)
    columns = ["path", "depth", "kind", "edge_attr", "edge_value", "split_attr"]
    model_nodes_df = Model.load(spark, run.model_path).nodes
    assert collect_sorted_rows(
        parse_report_nodes(reports_df, []), *columns, "label"
    ) == collect_sorted_rows(
        model_nodes_df.selectExpr(*columns, "if(kind = 'leaf', label, NULL)")
    )


def test_cli_exports_trains_and_predicts(spark, tmp_path, capsys):
    rows = [
        ("a b", 1, "x:y"),
        ("a,b", 1, "x:y"),
        ("", None, "z"),
        ("\n", 2, "z"),
        ("q", 3, None),
    ]
    table_dir, export_dir, output_dir, predictions_dir = (
        str(tmp_path / name) for name in "tfol"
    )
    create_df(spark, rows, "text string, size int, kind string").write.parquet(
        table_dir
    )

    assert (
        main(
            [
                "export",
                table_dir,
                export_dir,
                "--attributes",
                "text",
                "size",
                "--target",
                "kind",
            ]
        )
        == 0
    )
    assert (
        read_part_files(f"{export_dir}/header")
        == "text: _, a_b\nsize: 1, 2, ?\nClass values: x_y, z\n"
    )
    assert (
        main(
            [
                "train",
                f"{export_dir}/header",
                f"{export_dir}/data",
                output_dir,
                "--strict",
            ]
        )
        == 0
    )
    cli_output = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert (
        main(["predict", cli_output["Model"], f"{export_dir}/data", predictions_dir])
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(predictions_dir), "line", "prediction"
    ) == [
        ("_,2,z", "z"),
        ("_,?,z", "z"),
        ("a_b,1,x_y", "x_y"),
        ("a_b,1,x_y", "x_y"),
    ]


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    assert main(["train", *write_tennis_files(tmp_path, header="a: x")]) == 1
    assert "no_class" in capsys.readouterr().err


def test_cli_runs_query(spark, data_dir, tmp_path):
    assert (
        main(["query", "rank_bucketed_lineitems", data_dir, str(tmp_path / "ranks")])
        == 0
    )
    ranks_df = spark.read.parquet(str(tmp_path / "ranks"))
    assert collect_sorted_rows(ranks_df.filter("is_best"), "attr") == [("price",)]
