"""Text files with headers of their own: quoting rules, placement by name, quarantine."""

import csv
import io

from strata import model as M
from strata.plans import jobs
from strata.sources.text_lines import load_lines, split_fields

HEADER = ";".join(M.RAW_COLUMNS)
VALUES = "1;2022;SP;2;B;500.0;500.0;500.0;500.0;600;1"


def test_fields_follow_the_quoting_rules():
    assert split_fields('a;"b;c";"d""e";f"g;;""\r') == (["a", "b;c", 'd"e', 'f"g', None, None], None)
    assert split_fields("") == ([None], None)
    assert split_fields(" a ;") == ([" a ", None], None)
    assert split_fields('a;"b') == (None, "unclosed_quote")
    assert split_fields('a;"b""') == (None, "unclosed_quote")
    assert split_fields('a;"b"c;d') == (None, "text_after_quote")
    assert split_fields('"' + '""' * 200_000 + '"')[0] == ['"' * 200_000]


def test_lines_are_placed_by_their_own_header_or_rejected(spark):
    # Made-up files: reordered columns with an extra one, a missing column, no header.
    turned = ";".join(["EXTRA", *reversed(M.RAW_COLUMNS)])
    lines = [
        ("a.csv", 1, HEADER), ("a.csv", 1, HEADER), ("a.csv", 2, VALUES), ("a.csv", 2, VALUES), ("a.csv", 3, VALUES + ";9"),
        ("a.csv", 4, '"' + VALUES), ("b.csv", 1, turned + "\r"), ("b.csv", 2, "São;" + ";".join(reversed(VALUES.split(";"))) + "\r"),
        ("c.csv", 1, HEADER.removesuffix(";TP_STATUS_REDACAO")), ("c.csv", 2, "x"), ("d.csv", 2, VALUES),
    ]
    df = spark.createDataFrame([(f, 2022, n, t) for f, n, t in lines], "source_file string, exam_year int, line_no long, line string")
    loaded = load_lines(df)
    assert loaded.rows.columns == [*M.RAW_COLUMNS, "EXTRA", "source_file", "line_no", M.BATCH]
    rows = sorted(loaded.rows.collect(), key=lambda r: r.source_file)
    assert [(r.source_file, r.EXTRA, r.line_no) for r in rows] == [("a.csv", None, 2), ("a.csv", None, 2), ("b.csv", "São", 2)]
    assert all([r[c] for c in M.RAW_COLUMNS] == VALUES.split(";") for r in rows)
    assert {(r.source_file, r.line_no, r.motivo) for r in loaded.rejected.collect()} == {
        ("a.csv", 3, "field_count"),
        ("a.csv", 4, "unclosed_quote"),
        ("c.csv", 2, "header_lacks_column"),
        ("d.csv", 2, "no_usable_header"),
    }


def test_headers_with_unusual_extra_columns(spark):
    # Made-up headers: another spelling, a reserved name, repeated names, columns without a name, a dot and a quote in a name.
    headers = {
        "a.csv": ["TP_LINGUA", "line_no"], "b.csv": ["TP_Lingua", "", ""], "c.csv": ["x", "x", "NU_ANO"], "d.csv": ["nu_ano", "a.b`c", "X_2"],
    }
    lines = []
    for name, extra in headers.items():
        lines += [(name, 2022, 1, ";".join([HEADER, *extra])), (name, 2022, 2, ";".join([VALUES, *[f"{name[0]}{i}" for i in range(len(extra))]]))]
    loaded = load_lines(spark.createDataFrame(lines, "source_file string, exam_year int, line_no long, line string"))
    assert loaded.rejected.collect() == []
    rows = {r.source_file: {k: v for k, v in r.asDict().items() if k not in M.RAW_COLUMNS and v is not None} for r in loaded.rows.collect()}
    common = {"line_no": 2, M.BATCH: 2022}
    assert rows == {
        "a.csv": {"TP_LINGUA": "a0", "line_no_2": "a1", "source_file": "a.csv", **common},
        "b.csv": {"TP_Lingua_2": "b0", "unnamed": "b1", "unnamed_2": "b2", "source_file": "b.csv", **common},
        "c.csv": {"x": "c0", "x_3": "c1", "NU_ANO_3": "c2", "source_file": "c.csv", **common},
        "d.csv": {"nu_ano_2": "d0", "a.b`c": "d1", "X_2": "d2", "source_file": "d.csv", **common},
    }
    assert all(r.NU_ANO == "2022" for r in loaded.rows.collect())
    assert len({c.lower() for c in loaded.rows.columns}) == len(loaded.rows.columns)


def test_no_lines_give_an_empty_table(spark):
    loaded = load_lines(spark.createDataFrame([], "source_file string, exam_year int, line_no long, line string"))
    assert loaded.rows.collect() == [] and loaded.rejected.collect() == []


def test_delivered_files_agree_with_a_plain_csv_reader(spark, data_dir):
    """Over the delivered lines: the same values as Python's strict CSV reader, file by file."""
    path = f"{data_dir}/odd"
    expected, headers = [], {}
    lines = spark.read.parquet(f"{path}/exam_csv_lines.parquet").orderBy("source_file", "line_no").collect()

    def read(text):
        try:
            return next(csv.reader(io.StringIO(text.removesuffix("\r")), delimiter=";", strict=True), [""])
        except csv.Error:
            return None

    for r in lines:
        if r.line_no == 1:
            headers[r.source_file] = read(r.line)
            continue
        header, fields = headers[r.source_file], read(r.line)
        if set(M.RAW_COLUMNS) <= set(header) and fields is not None and len(fields) == len(header):
            values = {k: v or None for k, v in zip(header, fields)}
            expected.append({**values, "source_file": r.source_file, "line_no": r.line_no, M.BATCH: r.exam_year})
    got = jobs.text_files_loaded(spark, path)
    assert expected
    rows = sorted(repr([r[c] for c in got.columns]) for r in got.collect())
    assert rows == sorted(repr([e.get(c) for c in got.columns]) for e in expected)
