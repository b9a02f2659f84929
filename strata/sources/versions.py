"""Stored layers of which readers only ever see complete, published versions.

Every write goes to a new folder, and nothing stored is changed afterwards. A
small table of publications says which folder holds each year of each layer.
One publication is one file of that table with the whole state of the store,
so it appears at once or not at all, for all layers together. A write that
stops midway leaves a folder that no publication names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import model as M
from strata.sources.layers import bounded_tasks, stored_at

PUBLICATIONS_SCHEMA = "version long, layer string, batch_year int, folder string, columns string"


@dataclass(frozen=True)
class Part:
    """One year of a layer, or a whole table (``batch_year`` is None).

    folder: where its rows are, below the store's base; None if it has none.
    columns: the layer's schema as JSON.
    """

    layer: str
    batch_year: int | None
    folder: str | None
    columns: str


class VersionedStore:
    """Layers under one base path. Only one writer may publish at a time; readers need no care."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def _publications(self) -> str:
        return f"{self.base}/_publications"

    def _latest(self) -> tuple[int, list[Part]]:
        """Number and parts of the latest publication: a row per layer and year."""
        if not stored_at(self.spark, self._publications):
            return 0, []
        published = self.spark.read.schema(PUBLICATIONS_SCHEMA).parquet(self._publications)
        version = published.agg(F.max("version")).first()[0] or 0
        rows = published.where(F.col("version") == version).drop("version").collect()
        return version, [Part(**row.asDict()) for row in rows]

    def published(self) -> list[Part]:
        return self._latest()[1]

    def write_years(self, df: DataFrame, layer: str, years: Iterable[int]) -> list[Part]:
        """Write the rows of ``years`` to a new folder, one partition per batch year.

        A year without rows gets a part without a folder, which publishes it as empty.
        """
        folder = f"{layer}/{uuid.uuid4().hex}"
        years = sorted({int(year) for year in years})
        with bounded_tasks(self.spark):
            df.where(F.col(M.BATCH).isin(years)).write.partitionBy(M.BATCH).parquet(f"{self.base}/{folder}")
        columns = df.schema.json()
        stored = self.spark.read.schema(df.schema).parquet(f"{self.base}/{folder}")
        filled = {row[0] for row in stored.select(M.BATCH).distinct().collect()}
        return [Part(layer, year, folder if year in filled else None, columns) for year in years]

    def write_table(self, df: DataFrame, layer: str) -> Part:
        """Write a small unpartitioned table to a new folder."""
        folder = f"{layer}/{uuid.uuid4().hex}"
        df.coalesce(1).write.parquet(f"{self.base}/{folder}")
        return Part(layer, None, folder, df.schema.json())

    def publish(self, parts: Iterable[Part]) -> None:
        """Make ``parts`` visible in place of what is published for their layers and years; the rest stays."""
        version, before = self._latest()
        state = replaced(before, parts)
        rows = [(version + 1, p.layer, p.batch_year, p.folder, p.columns) for p in state]
        self.spark.createDataFrame(rows, PUBLICATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(self._publications)

    def read_parts(self, parts: Iterable[Part], layer: str, years: Iterable[int] | None = None) -> DataFrame:
        """The rows of one layer among ``parts``, of all years or of the given ones.

        Columns that a year's folder lacks are NULL there. Only the folders of these years are opened.
        """
        of_layer = [part for part in parts if part.layer == layer]
        if not of_layer:
            raise ValueError(f"nothing is published for {layer}")
        wanted = None if years is None else {int(year) for year in years}
        folders: dict[tuple[str, str], list[str]] = {}
        for part in of_layer:
            if part.folder is not None and (wanted is None or part.batch_year in wanted):
                path = f"{self.base}/{part.folder}"
                rows = path if part.batch_year is None else f"{path}/{M.BATCH}={part.batch_year}"
                folders.setdefault((path, part.columns), []).append(rows)
        if not folders:
            return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(of_layer[0].columns)))
        frames = [
            self.spark.read.schema(T.StructType.fromJson(json.loads(columns))).option("basePath", path).parquet(*rows)
            for (path, columns), rows in sorted(folders.items())
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def read(self, layer: str, years: Iterable[int] | None = None) -> DataFrame:
        """A layer as last published."""
        return self.read_parts(self.published(), layer, years)


def replaced(before: Iterable[Part], after: Iterable[Part]) -> list[Part]:
    """``before`` with the parts of ``after`` in place of those of the same layer and year."""
    state = {(part.layer, part.batch_year): part for part in [*before, *after]}
    return list(state.values())
