"""Reading delivered CSV files with exact line numbers.

Each delivered file is named in the manifest with its exam year and layout.
Files are read one (year, layout) group at a time with the layout's declared
all-text schema, so a file whose header differs from its layout fails the read
instead of silently shifting columns; groups are then stacked by column name.

Line numbers are exact without reading a file in one task: within a file
split, rows keep their order and ``monotonically_increasing_id`` increases by
one per row, so a row's line is the header line, plus the rows of the file's
earlier splits (a small per-split count table), plus its position in its split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import model as M
from strata.operators.joins import broadcast_if_bounded
from strata.sources.raw import check_columns, stack_layouts

# Column order of the two delivered CSV layouts (header names, all text).
CSV_LAYOUTS = {
    "base": T.StructType([T.StructField(c, T.StringType(), True) for c in M.RAW_COLUMNS]),
    "wide": T.StructType(
        [
            T.StructField(c, T.StringType(), True)
            for c in [
                "NU_INSCRICAO",
                "NU_ANO",
                "CO_MUNICIPIO_PROVA",
                "SG_UF_PROVA",
                "TP_PRESENCA_CN",
                "TP_PRESENCA_CH",
                "TP_PRESENCA_LC",
                "TP_PRESENCA_MT",
                "TP_ESCOLA",
                "TP_STATUS_REDACAO",
                "NU_NOTA_CN",
                "NU_NOTA_CH",
                "NU_NOTA_LC",
                "NU_NOTA_MT",
                "NU_NOTA_REDACAO",
                "Q006",
            ]
        ]
    ),
}

_GLOB_SPECIAL = "\\{}[]*?,"


def _glob_escape(name: str) -> str:
    return "".join("\\" + ch if ch in _GLOB_SPECIAL else ch for ch in name)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add source_file (file name) and line_no (header is line 1) to CSV rows.

    Assumes one record per line (no quoted line breaks, no blank lines).
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("_path").alias("_p"),
        F.col("_block").alias("_b"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    joined = tagged.join(
        offsets, (tagged["_path"] == offsets["_p"]) & (tagged["_block"] == offsets["_b"]), "inner"
    )
    line = F.lit(2).cast("long") + F.col("_before") + (F.col("_mid") - F.col("_first"))
    return joined.select(*df.columns, "source_file", line.alias("line_no"))


def read_csv_deliveries(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame,
    years: Iterable[int] = M.DEFAULT_YEARS,
    sep: str = ",",
    encoding: str = "UTF-8",
    layouts: dict[str, T.StructType] = CSV_LAYOUTS,
    files_per_read: int = 10_000,
) -> DataFrame:
    """Lines of the requested years' delivered CSV files, stacked by name.

    Only files listed in the manifest for those years are read; an announced
    file that never arrived is simply absent. Every field stays text exactly
    as delivered ('2022.0', ' 512.3', 'nan' survive); an unquoted empty field
    is NULL. Delivery time and batch year come from the manifest, which may be of
    any length: a year's files are read ``files_per_read`` at a time.
    """
    for name, layout in layouts.items():
        check_columns(layout.fieldNames(), M.RAW_COLUMNS, f"declared {name} layout")
    years = [int(y) for y in years]
    manifest = deliveries.where(F.col("exam_year").isin(years)).select(
        "source_file", "exam_year", "layout", "delivered_at"
    )
    # One row per read, not per file; a read lists its own files once more when it is planned.
    number = F.row_number().over(Window.partitionBy("exam_year", "layout").orderBy("source_file")) - 1
    reads = (
        manifest.select("exam_year", "layout", "source_file").distinct()
        .withColumn("part", F.floor(number / files_per_read))
        .groupBy("exam_year", "layout", "part")
        .agg(F.sort_array(F.collect_list("source_file")).alias("names"))
        .orderBy("exam_year", "layout", "part")
    )
    parts = []
    for read in reads.toLocalIterator():
        schema, names = layouts[read["layout"]], read["names"]
        pattern = f"{folder.rstrip('/')}/{{{','.join(map(_glob_escape, names))}}}"
        try:
            df = (
                spark.read.schema(schema)
                .option("header", True)
                .option("enforceSchema", False)
                .option("sep", sep)
                .option("encoding", encoding)
                .option("mode", "PERMISSIVE")
                .csv(pattern)
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # none of these announced files arrived
        parts.append(with_line_numbers(df))
    if not parts:
        empty = spark.createDataFrame([], M.WIDE_LAYOUT)
        return empty.withColumn(M.BATCH, F.lit(None).cast("int"))
    stacked = stack_layouts(*parts).drop("delivered_at")
    info = broadcast_if_bounded(
        manifest.select("source_file", "delivered_at", F.col("exam_year").cast("int").alias(M.BATCH))
    )
    return stacked.join(info, "source_file", "inner").select(*M.STACKED_COLUMNS, M.BATCH)
