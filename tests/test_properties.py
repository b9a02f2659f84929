"""Properties: partitioning does not change results, lookups keep rows, keys stay unique."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata import model as M
from strata.plans import gold as G
from strata.plans.silver import silver_transform

SCORES = st.sampled_from(["512.3", "0", "1000", "nan", "", None, " 498.5", "512,3", "abc", "700.0"])
STATUS = st.sampled_from(["1", "1.0", "2", None, "", " 1"])
CODE = st.sampled_from(["A", "C", "H", "Q", "q", " ", None, "Z"])
STATE = st.sampled_from(["SP", "PI", "sp", "XX", None, "RS"])
SCHOOL = st.sampled_from(["1", "2", "3", "2.0", "4", "", None])
ROW = st.tuples(
    st.integers(min_value=1, max_value=12), st.sampled_from(["2021", "2022", None]), STATE, SCHOOL, CODE,
    SCORES, SCORES, SCORES, SCORES, SCORES, STATUS, st.integers(min_value=2, max_value=30), st.integers(min_value=0, max_value=3),
)


def _frame(spark, rows):
    # Made-up candidate lines covering dirty codes and repeated ids.
    import datetime as dt

    data = [
        (f"{i:04d}", ano, uf, esc, q, cn, ch, lc, mt, rd, st_, f"f{day}.csv", line, dt.datetime(2022, 1, 1 + day), 2021 + day % 2)
        for (i, ano, uf, esc, q, cn, ch, lc, mt, rd, st_, line, day) in rows
    ]
    schema = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz, batch_year int"
    from strata.sources.raw import stack_layouts

    return stack_layouts(spark.createDataFrame(data, schema)).select(*M.STACKED_COLUMNS, M.BATCH)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_silver_and_gold_ignore_partitioning(spark, rows):
    df = _frame(spark, rows)
    # Lines sharing (source_file, line_no) must be copies; keep the first of each.
    df = df.dropDuplicates(["source_file", "line_no"])
    one = silver_transform(df.coalesce(1))
    many = silver_transform(df.repartition(7))
    assert _rows(one) == _rows(many)
    assert _rows(G.gold_income_scores(one)) == _rows(G.gold_income_scores(many))
    assert _rows(G.gold_school_gap(one)) == _rows(G.gold_school_gap(many))
    keys = one.groupBy(M.BATCH, M.ID).count()
    assert keys.where(F.col("count") > 1).count() == 0
    total = G.gold_income_scores(one).agg(F.sum("qtd_participantes")).collect()[0][0] or 0
    assert total == one.where(F.col(M.ID).isNotNull()).count()
