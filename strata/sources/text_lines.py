"""Delivered text files whose headers differ, given as one row per text line.

Every file names its own columns in its first line. Values are placed by those
names, so neither column order nor extra columns need declaring, and a line
that does not fit its header is set aside with the reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import model as M
from strata.operators.joins import broadcast_if_bounded
from strata.session import shared_root

_FIELD = re.compile(r'"([^"]*+(?:""[^"]*+)*+)"(?=;|\Z)|(?!")([^;]*)')
_QUOTED = re.compile(r'"[^"]*+(?:""[^"]*+)*+"')

UNCLOSED_QUOTE = "unclosed_quote"
TEXT_AFTER_QUOTE = "text_after_quote"
FIELD_COUNT = "field_count"
NO_HEADER = "no_usable_header"
MISSING_COLUMN = "header_lacks_column"


def split_fields(line: str) -> tuple[list[str | None] | None, str | None]:
    """The line's fields, empty ones as None; or None and what is wrong with its quotes.

    Only a quote that begins a field quotes it; a doubled quote inside means one.
    """
    line = line.removesuffix("\r")
    fields: list[str | None] = []
    at = 0
    while at <= len(line):
        field = _FIELD.match(line, at)
        if field is None:
            return None, TEXT_AFTER_QUOTE if _QUOTED.match(line, at) else UNCLOSED_QUOTE
        quoted, plain = field.groups()
        fields.append((plain if quoted is None else quoted.replace('""', '"')) or None)
        at = field.end() + 1
    return fields, None


@dataclass
class LoadedLines:
    """rows: one per accepted data line; rejected: the other data lines with ``motivo``."""

    rows: DataFrame
    rejected: DataFrame


def output_names(columns: Iterable[tuple[str, int]], required: list[str]) -> dict[tuple[str, int], str]:
    """A distinct column name for each (header name, its how-manieth use in one header).

    ``required`` columns keep their names. So do others, unless a name is taken by a
    required column, by one of ``source_file``, ``line_no`` and ``batch_year``, or
    by another spelling in upper or lower case; those get the next free number
    behind it. Columns without a name are called ``unnamed``.
    """
    names = {(name, 1): name for name in required}
    taken = {name.lower() for name in [*required, "source_file", "line_no", M.BATCH]}
    for name, nth in sorted(set(columns) - set(names), key=lambda column: (column[1], column[0])):
        wanted = name or "unnamed"
        free = (wanted if n == 1 else f"{wanted}_{n}" for n in count(nth))
        names[name, nth] = next(label for label in free if label.lower() not in taken)
        taken.add(names[name, nth].lower())
    return names


def load_lines(lines: DataFrame, required: list[str] = M.RAW_COLUMNS) -> LoadedLines:
    """Split text lines (source_file, exam_year, line_no, line) into the columns their files name.

    ``rows`` has the ``required`` columns, then every other column that an
    accepted file names, by name, then source_file, line_no and batch_year; all
    values are unchanged text, NULL where empty or where a file lacks the column.
    Names that Spark could not tell apart are numbered (see ``output_names``).
    Repeated lines are kept. All data lines of a file are rejected if its header
    is absent, has a broken quote, or lacks a required column.
    """
    shared_root(lines.sparkSession)
    split = F.udf(split_fields, "fields array<string>, fault string", useArrow=True)
    # Lines are split once; headers, rows and rejected lines are then read from the checkpoint.
    parsed = lines.select("source_file", "exam_year", "line_no", "line", split("line").alias("p")).checkpoint()
    fields = F.transform("p.fields", lambda name: F.coalesce(name, F.lit("")))

    def numbered(name: Column, i: Column) -> Column:
        before = F.filter(F.slice(fields, 1, i + 1), lambda other: other == name)
        return F.struct(name.alias("name"), F.size(before).alias("nth"))

    complete = F.size(F.array_except(F.array(*map(F.lit, required)), fields)) == 0
    headers = (
        parsed.where("line_no = 1")
        .select(
            "source_file",
            F.transform(fields, numbered).alias("names"),
            F.when(F.col("p.fields").isNull(), NO_HEADER).when(~complete, MISSING_COLUMN).alias("unfit"),
        )
        .dropDuplicates(["source_file"])
    )
    # One row per distinct column name of all files.
    named = headers.where("unfit is null").select(F.explode("names").alias("c")).select("c.name", "c.nth").distinct()
    labels = output_names([(r["name"], r["nth"]) for r in named.toLocalIterator()], required)
    extra = sorted((label, column) for column, label in labels.items() if column not in {(name, 1) for name in required})

    reason = (
        F.when(F.col("names").isNull() & F.col("unfit").isNull(), NO_HEADER)
        .when(F.col("unfit").isNotNull(), F.col("unfit"))
        .when(F.col("p.fault").isNotNull(), F.col("p.fault"))
        .when(F.size("p.fields") != F.size("names"), FIELD_COUNT)
    )
    data = (
        parsed.where("line_no > 1")
        .join(broadcast_if_bounded(headers), "source_file", "left")
        .withColumn("motivo", reason)
        .withColumn(M.BATCH, F.col("exam_year").cast("int"))
    )

    def value(name: str, nth: int) -> Column:
        return F.try_element_at("values", F.struct(F.lit(name).alias("name"), F.lit(nth).alias("nth")))

    rows = (
        data.where("motivo is null")
        .withColumn("values", F.map_from_arrays("names", "p.fields"))
        .select(
            *[value(name, 1).alias(name) for name in required],
            *[value(*column).alias(label) for label, column in extra],
            "source_file",
            "line_no",
            M.BATCH,
        )
    )
    rejected = data.where("motivo is not null").select("source_file", "line_no", "line", "motivo", M.BATCH)
    return LoadedLines(rows, rejected)
