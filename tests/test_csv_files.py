"""Tests for reading and writing CSV exports. All customers and malformed files are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.made_up import create_raw_df
from tillworks.schema import EXPORTS
from tillworks.session import configured
from tillworks.sources.csv_files import UnreadableExport, read_export, write_export
from tillworks.sources.files import Folder

CUSTOMERS = EXPORTS.customers


def read_in_file_order(spark, path) -> list[tuple]:
    df = read_export(spark, str(path), CUSTOMERS)
    return [tuple(row) for row in df.orderBy("row_no").drop("row_no").collect()]


def write_files(folder: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return folder


@pytest.mark.parametrize("breaks", [["\n", "\r", "\r\n"], ["\n"], ["\r"], []], ids=repr)
def test_multi_file_round_trip_preserves_values_and_order(
    spark, tmp_path, no_broadcasts, breaks
):
    rng = random.Random(5)
    tokens = ['"', '"', ",", *breaks, "\\", " ", "\t", "#", "NA", "é"]
    tokens += ["\ufeff", "\u2028", "\x00", "\x1a", "\x85"]

    def make_field():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    records = [(make_field(), make_field(), make_field()) for _ in range(4000)] + [
        ("x" * 100_000, None, "")
    ]
    expected = [tuple(value or None for value in record) for record in records]
    write_export(
        create_raw_df(spark, CUSTOMERS, records), str(tmp_path), CUSTOMERS.columns
    )
    assert read_in_file_order(spark, tmp_path) == expected

    files = sorted(tmp_path.glob("*.csv"))
    stdlib_rows = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert tuple(header) == CUSTOMERS.columns
        stdlib_rows += [tuple(value or None for value in row) for row in rows]
    assert len(files) > 1 and stdlib_rows == expected


def test_export_overwrites_previous_export_and_keeps_other_files(
    spark, tmp_path, no_broadcasts
):
    write_files(tmp_path, {"added.csv": "customer_id,name,email\nc0,Al,e0"})
    for count in (40, 1, 0):
        records = [(f"c{count}", f"Name {n}", "e") for n in range(count)]
        write_export(
            create_raw_df(spark, CUSTOMERS, records), str(tmp_path), CUSTOMERS.columns
        )
        files = [
            path.read_text().splitlines()[1:]
            for path in sorted(tmp_path.rglob("*.csv"))
        ]
        stdlib_rows = [tuple(row) for lines in files for row in csv.reader(lines)]
        assert (
            read_in_file_order(spark, tmp_path)
            == stdlib_rows
            == [("c0", "Al", "e0"), *records]
        )


def test_interrupted_export_never_exposes_partial_data(spark, tmp_path, monkeypatch):
    df = create_raw_df(spark, CUSTOMERS, [("c1", "Ada", "e1")])
    write_export(df, str(tmp_path), CUSTOMERS.columns)
    with pytest.raises(PySparkException):
        write_export(
            df.filter("raise_error(name) IS NULL"), str(tmp_path), CUSTOMERS.columns
        )
    assert read_in_file_order(spark, tmp_path) == [("c1", "Ada", "e1")]

    def fail_on_csv_move(folder, source, name, original_move=Folder.move_in):
        if name.endswith(".csv"):
            raise ConnectionError("made-up crash")
        original_move(folder, source, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_in", fail_on_csv_move)
        write_export(df, str(tmp_path), CUSTOMERS.columns)
    with pytest.raises(UnreadableExport, match="interrupted"):
        read_in_file_order(spark, tmp_path)
    write_export(df, str(tmp_path), CUSTOMERS.columns)
    assert read_in_file_order(spark, tmp_path) == [("c1", "Ada", "e1")]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "b [1]+%20.csv": '\ufeff"email",remark,customer_id,name\r\ne3,x,c3,Cy\r\n\r\ne4\r\n',
        "a/late.csv": 'customer_id,name,email\nc1,"Ada\ncustomer_id,email",e1\n'
        + "c2,Bo,e2\n" * 50,
        "c.csv": "\ncustomer_id,email,email\nc5,e5,other",
        "b0.csv": '"a\nremark",customer_id,email\n,c7,"Smith,"Jr',
        "b[.csv": 'customer_id,email\nc8,"Big" Al',
        "d.csv": "customer_id,name,email,EMAIL,_metadata,path,a.b,`,\n",
    }
    write_files(tmp_path, files)
    (tmp_path / "e.csv.gz").write_bytes(
        gzip.compress(b"customer_id,name,email\nc6,Flo,e6\n")
    )
    assert read_in_file_order(spark, tmp_path) == [
        ("c1", "Ada\ncustomer_id,email", "e1"),
        *[("c2", "Bo", "e2")] * 50,
        ("c3", "Cy", "e3"),
        (None, None, "e4"),
        ("c7", "Unknown", "Smith,Jr"),
        ("c8", "Unknown", "Big Al"),
        ("c5", "Unknown", "e5"),
        ("c6", "Flo", "e6"),
    ]


@pytest.mark.parametrize("line_ends", [("\r\n", "\r\n"), ("\r", "\r"), ("\n", "\r\n")])
def test_preserves_quoted_newlines_with_any_line_terminator(spark, tmp_path, line_ends):
    header_eol, row_eol = line_ends
    text = f'customer_id,name,email{header_eol}c1,"a\r\nb\nc\rd",e1{row_eol}c2,Bo,e2{row_eol}'
    write_files(tmp_path, {"all.csv": text})
    assert read_in_file_order(spark, tmp_path) == [
        ("c1", "a\r\nb\nc\rd", "e1"),
        ("c2", "Bo", "e2"),
    ]


def test_preserves_row_order_across_file_splits(spark, tmp_path):
    records = [(f"c{n}", "Name", "e") for n in range(5000)]
    write_files(
        tmp_path, {"all.csv": "\n".join(map(",".join, [CUSTOMERS.columns, *records]))}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert len(read_export(spark, str(tmp_path), CUSTOMERS).inputFiles()) > 10
        assert read_in_file_order(spark, tmp_path / "all.csv") == records


@pytest.fixture(params=["128m", "700"])
def split_size(spark, request):
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with configured(spark, settings):
        yield


def test_matches_stdlib_csv_reader_on_random_files(spark, tmp_path, split_size):
    rng = random.Random(2)

    def make_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(["", "plain", '27" screen', 'a""b"', "\ufeff", " "])
        tokens = ['""', ",", ',""', "\n", "\n", "\r\n", "\r", "a"]
        suffix = rng.choice(['"', '"', '" ', '" and "more'])
        return '"' + "".join(rng.choices(tokens, k=rng.randrange(7))) + suffix

    def make_record() -> str:
        fields = [make_field() for _ in range(rng.randint(1, 3))]
        return ",".join(fields) + rng.choice(["\n", "\n", "\r\n", "\r", "\n\r\n\n"])

    multi_split_record = 'c1,"' + "c2,Bo,e2\n\n" * 400 + '",e1\n'
    records = [
        *(make_record() for _ in range(1500)),
        multi_split_record,
        *(make_record() for _ in range(1500)),
    ]
    text = "\nemail,name,customer_id\r" + "".join(records) + "last"
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [tuple(value or None for value in [*row, "", ""][2::-1]) for row in rows]

    small_csv = "customer_id,email\nc0,e0"
    write_files(tmp_path, {"a.csv": "\ufeff" + text, "b.csv": small_csv, "c.csv": text})
    assert read_in_file_order(spark, tmp_path / "c.csv") == expected
    assert read_in_file_order(spark, tmp_path) == [
        *expected,
        ("c0", "Unknown", "e0"),
        *expected,
    ]


@pytest.mark.parametrize("ending", ['c3,"e\n3",one too many', 'c3,"', '"'])
def test_detects_malformed_record_after_quoted_newlines(
    spark, tmp_path, split_size, ending
):
    write_files(
        tmp_path, {"all.csv": "customer_id,email\n" + 'c1,"e\n1"\n' * 200 + ending}
    )
    with pytest.raises(UnreadableExport, match="over-long record|ends inside"):
        read_in_file_order(spark, tmp_path)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "customer_id,name\nc1,Ada",
        "customer_id, email\nc1,e1",
        "A title line\ncustomer_id,email\nc1,e1",
        "customer_id,email\nc1,e1,one too many",
        "customer_id,remark,email\nc1,,e1,",
        'customer_id,email\nc1,"two\nlines",one too many',
        'customer_id,name,email\nc1,"cut off',
        'customer_id,name,email\nc1,Ada,"cut off',
        'customer_id,name,email\nc2,Bo,"\nc3,Cy,e3\nc4,Di,e4\n',
        "\r\n\n",
    ],
)
def test_single_malformed_file_makes_export_unreadable(spark, tmp_path, text):
    write_files(tmp_path, {"good.csv": "customer_id,email\nc0,e0", "other.csv": text})
    with pytest.raises(UnreadableExport):
        read_in_file_order(spark, tmp_path)


def test_missing_export_is_unreadable(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(UnreadableExport):
            read_export(spark, str(path), CUSTOMERS)


def test_large_file_with_quoted_newlines_is_read_in_parallel(spark, tmp_path):
    records = [(f"c{n}", "Ada\nof\nLovelace", "e") for n in range(40_000)]
    with (tmp_path / "all.csv").open("w", newline="") as file:
        csv.writer(file).writerows([CUSTOMERS.columns, *records])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        df = read_export(spark, str(tmp_path), CUSTOMERS)
    in_place_files = [path for path in df.inputFiles() if "in-place" in path]
    assert len(in_place_files) >= 8
    assert (
        spark.read.parquet(*in_place_files).filter("fragment IS NULL").count() > 39_950
    )
    assert [
        tuple(row) for row in df.orderBy("row_no").drop("row_no").collect()
    ] == records


def test_landing_files_compress_random_ids(spark, tmp_path):
    rng = random.Random(6)
    ids = [rng.randbytes(32).hex() for _ in range(5000)]
    text = "customer_id,email\n" + "".join(f"{customer_id},e\n" for customer_id in ids)
    input_dir = write_files(tmp_path / "in", {"a.csv": text})
    landing_dir = tmp_path / "landing"
    df = read_export(spark, str(input_dir), CUSTOMERS, str(landing_dir))
    assert [row.customer_id for row in df.orderBy("row_no").collect()] == ids
    assert sum(
        file.stat().st_size for file in landing_dir.rglob("part-*.parquet")
    ) < 0.7 * len(text)
