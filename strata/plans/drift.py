"""Delivered files whose scores are distributed unlike the rest of their exam year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.numeric import to_double
from strata.sources.raw import attach_batch_year

#: Subjects in their order of preference among equally near ones, as the raw score columns end.
SUBJECTS = [c.removeprefix("NU_NOTA_") for c in M.RAW_SCORE_COLUMNS]


def _counts(name: str) -> list[str]:
    return [f"{name}_{s}" for s in SUBJECTS]


def score_drift(layouts: list[DataFrame], deliveries: DataFrame) -> DataFrame:
    """Per listed file and subject: how far its scores lie from those of the year's other files, and which subject is nearest.

    ``distancia`` is the greatest difference between the two shares of scores at
    or below any value (Kolmogorov and Smirnov's distance). A file whose
    ``materia_mais_proxima`` is another subject probably has swapped columns.
    Both are NULL where one side has no scores. Repeated lines count once.

    Lines are counted per file and distinct score. Between two neighbouring
    scores of a file its own share stands still and the others' only grows, so
    the greatest difference is at one of the file's scores or just below it.
    """
    lines = [f.dropDuplicates(["source_file", "line_no"]).select("source_file", *M.RAW_SCORE_COLUMNS) for f in layouts]
    lines = attach_batch_year(reduce(DataFrame.unionByName, lines), deliveries, how="inner").where(F.col(M.BATCH).isNotNull())
    scores = F.array(*[F.struct(F.lit(s).alias("s"), to_double(c).alias("x")) for s, c in zip(SUBJECTS, M.RAW_SCORE_COLUMNS)])
    # The row with a NULL score keeps files without any score.
    points = (
        lines.select("source_file", M.BATCH, F.explode(scores).alias("p"))
        .groupBy("source_file", M.BATCH, F.col("p.x").alias("x"))
        .agg(*[F.count_if(F.col("p.s") == s).alias(f"n_{s}") for s in SUBJECTS])
        .withColumns({n: F.when(F.col("x").isNotNull(), F.col(n)).otherwise(0) for n in _counts("n")})
    )

    def running(table: DataFrame, key: str, prefix: str) -> DataFrame:
        """Scores at or below each value, and all scores, of each group."""
        group = Window.partitionBy(key)
        up_to = group.orderBy(F.col("x").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {f"{prefix}_{s}": F.sum(f"n_{s}").over(up_to) for s in SUBJECTS}
        return table.withColumns(sums | {f"{prefix}all_{s}": F.sum(f"n_{s}").over(group) for s in SUBJECTS})

    year = points.groupBy(M.BATCH, "x").agg(*[F.sum(n).alias(n) for n in _counts("n")])
    year = running(year, M.BATCH, "year").withColumnsRenamed({f"n_{s}": f"at_{s}" for s in SUBJECTS})
    year = year.withColumnsRenamed({M.BATCH: "_batch", "x": "_x"})
    own = running(points, "source_file", "own")
    both = own.join(year, (own[M.BATCH] == year["_batch"]) & own["x"].eqNullSafe(year["_x"]))

    def distance(subject: str, other: str) -> Column:
        own_all = F.col(f"ownall_{subject}").cast("double")
        rest_all = (F.col(f"yearall_{other}") - F.col(f"ownall_{other}")).cast("double")
        at = F.col(f"own_{subject}"), F.col(f"year_{other}") - F.col(f"own_{other}")
        below = at[0] - F.col(f"n_{subject}"), at[1] - F.col(f"at_{other}") + F.col(f"n_{other}")
        # Whole numbers up to the one division: equal distances stay equal.
        apart = [F.abs(mine * rest_all - rest * own_all) for mine, rest in (at, below)]
        return F.when((own_all > 0) & (rest_all > 0), F.greatest(*apart) / (own_all * rest_all))

    files = both.groupBy("source_file", M.BATCH).agg(
        *[F.sum(n).alias(n) for n in _counts("n")],
        *[F.sum(F.col("x") * F.col(f"n_{s}")).alias(f"sum_{s}") for s in SUBJECTS],
        *[F.max(distance(s, other)).alias(f"{s}_{other}") for s in SUBJECTS for other in SUBJECTS],
    )

    def row(subject: str) -> Column:
        order = [subject, *[s for s in SUBJECTS if s != subject]]
        near = F.array_min(F.array(*[F.col(f"{subject}_{other}") for other in order]))
        return F.struct(
            F.lit(subject).alias("materia"),
            F.col(f"n_{subject}").alias("qtd_notas"),
            F.when(F.col(f"n_{subject}") > 0, F.col(f"sum_{subject}") / F.col(f"n_{subject}")).alias("nota_media"),
            F.col(f"{subject}_{subject}").alias("distancia"),
            F.coalesce(*[F.when(F.col(f"{subject}_{other}") == near, F.lit(other)) for other in order]).alias("materia_mais_proxima"),
        )

    return files.select("source_file", M.BATCH, F.inline(F.array(*map(row, SUBJECTS))))
