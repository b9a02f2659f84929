"""Reference SQL for DuckDB, used to check the Spark jobs.

Each constant states in plain SQL what one job returns, over the delivered
tables registered as views named ``exam_raw``, ``exam_raw_wide`` and
``exam_deliveries``. Shared pieces (lenient casts, the Silver rows) are
spelled once and composed; every constant is complete SQL text.
"""

from __future__ import annotations

from strata import model as M

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

REPLAY_CUTOFF = "2023-06-01"


def _dbl(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{_NUM}') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END)"


def _whole(x: str) -> str:
    d = _dbl(x)
    return (
        f"(CASE WHEN {d} = round({d}) AND {d} >= -9223372036854775808.0 AND {d} < 9223372036854775808.0 "
        f"THEN CAST({d} AS BIGINT) END)"
    )


def _mean(x: str) -> str:
    return f"(CAST(SUM(CAST({x} AS DECIMAL(18,6))) AS DOUBLE) / COUNT({x}))"


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10 + 0.0)"


def _r_away(x: str, d: int) -> str:
    s = 10**d
    return f"(round(({x}) * {s}.0) / {s}.0 + 0.0)"


def _case(col: str, mapping: dict, default: str = "NULL") -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"

    whens = " ".join(f"WHEN {col} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {default} END)"


_CODE_TO_BAND = {code: label for label, codes in M.INCOME_BANDS for code in codes}
_BAND_ORDINAL = {label: i + 1 for i, label in enumerate(M.BAND_LABELS)}
_STACKED = ", ".join(M.STACKED_COLUMNS)

_LINES = f"""lines AS (
  SELECT r.*, CAST(d.exam_year AS INTEGER) AS batch_year
  FROM (SELECT {_STACKED} FROM (SELECT * FROM exam_raw UNION ALL BY NAME SELECT * FROM exam_raw_wide)) r
  LEFT JOIN exam_deliveries d ON r.source_file = d.source_file
)"""

_TYPED = f"""typed AS (
  SELECT NU_INSCRICAO AS numero_inscricao, {_whole('NU_ANO')} AS ano, SG_UF_PROVA AS uf,
         {_whole('TP_ESCOLA')} AS tipo_escola_codigo, Q006 AS renda_codigo,
         {_dbl('NU_NOTA_CN')} AS nota_ciencias_natureza, {_dbl('NU_NOTA_CH')} AS nota_ciencias_humanas,
         {_dbl('NU_NOTA_LC')} AS nota_linguagens, {_dbl('NU_NOTA_MT')} AS nota_matematica,
         {_dbl('NU_NOTA_REDACAO')} AS nota_redacao, {_whole('TP_STATUS_REDACAO')} AS status_redacao_codigo,
         CO_MUNICIPIO_PROVA, TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT,
         source_file, line_no, delivered_at, batch_year
  FROM {{src}}
)"""

_VALID = """valid AS (
  SELECT * FROM typed
  WHERE nota_ciencias_natureza IS NOT NULL AND nota_ciencias_humanas IS NOT NULL AND nota_linguagens IS NOT NULL
    AND nota_matematica IS NOT NULL AND nota_redacao IS NOT NULL AND status_redacao_codigo = 1
)"""

_ENRICH = f"""numero_inscricao, ano, uf, tipo_escola_codigo, renda_codigo, nota_ciencias_natureza,
    nota_ciencias_humanas, nota_linguagens, nota_matematica, nota_redacao, status_redacao_codigo,
    CO_MUNICIPIO_PROVA, TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT,
    source_file, line_no, delivered_at,
    {_case('renda_codigo', _CODE_TO_BAND, "'" + M.NOT_STATED + "'")} AS faixa_renda,
    {_case('renda_codigo', M.INCOME_DESCRIPTIONS)} AS renda_descricao,
    {_case('tipo_escola_codigo', M.SCHOOL_TYPES)} AS tipo_escola,
    {_case('uf', M.STATE_REGIONS)} AS regiao,
    batch_year"""


def _silver_ctes(src: str = "lines", direction: str = "") -> str:
    return f"""{_TYPED.format(src=src)},
{_VALID},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_year, numero_inscricao
                               ORDER BY delivered_at {direction}, source_file {direction}, line_no {direction}) AS rn
  FROM valid
),
silver AS (SELECT {_ENRICH} FROM ranked WHERE rn = 1)"""


_SILVER_WITH = f"WITH {_LINES},\n{_silver_ctes()}"

# Silver: one typed, valid, enriched row per batch year and registration number.
SILVER_ROWS = f"{_SILVER_WITH}\nSELECT * FROM silver"

_INCOME_AGG = f"""count(numero_inscricao) AS qtd_participantes,
    {_mean('nota_ciencias_natureza')} AS m1, {_mean('nota_ciencias_humanas')} AS m2,
    {_mean('nota_linguagens')} AS m3, {_mean('nota_matematica')} AS m4, {_mean('nota_redacao')} AS m5"""

_INCOME_OUT = f"""CASE WHEN faixa_renda = '{M.NOT_STATED}' THEN NULL ELSE faixa_renda END AS faixa_renda,
    qtd_participantes, {_r1('m1')} AS nota_media_ciencias_natureza, {_r1('m2')} AS nota_media_ciencias_humanas,
    {_r1('m3')} AS nota_media_linguagens, {_r1('m4')} AS nota_media_matematica, {_r1('m5')} AS nota_media_redacao,
    {_r1('(m1 + m2 + m3 + m4 + m5) / 5.0')} AS nota_media_geral"""

# Gold income scores: candidates and rounded mean scores per income band.
INCOME_SCORES = f"""{_SILVER_WITH},
g AS (SELECT faixa_renda, {_INCOME_AGG} FROM silver GROUP BY faixa_renda)
SELECT {_INCOME_OUT} FROM g"""

# Gold income scores per exam year.
INCOME_SCORES_BY_YEAR = f"""{_SILVER_WITH},
g AS (SELECT ano, faixa_renda, {_INCOME_AGG} FROM silver WHERE ano IS NOT NULL GROUP BY ano, faixa_renda)
SELECT ano, {_INCOME_OUT} FROM g"""

# Count and unrounded subject means per Silver band label.
BAND_MEANS = f"""{_SILVER_WITH}
SELECT faixa_renda, {_INCOME_AGG.replace(' AS m1', ' AS nota_media_ciencias_natureza').replace(' AS m2', ' AS nota_media_ciencias_humanas').replace(' AS m3', ' AS nota_media_linguagens').replace(' AS m4', ' AS nota_media_matematica').replace(' AS m5', ' AS nota_media_redacao')}
FROM silver GROUP BY faixa_renda"""


def _school_cells(keys: str, where: str = "") -> str:
    cells = []
    for label, name in ((M.NOT_STATED, "nota_media_nao_informado"), (M.PRIVATE, "nota_media_privada"), (M.PUBLIC, "nota_media_publica")):
        mt = _mean(f"CASE WHEN tipo_escola = '{label}' THEN nota_matematica END")
        rd = _mean(f"CASE WHEN tipo_escola = '{label}' THEN nota_redacao END")
        cells.append(f"{_r1(f'({mt} + {rd}) / 2.0')} AS {name}")
    return f"""g AS (
  SELECT {keys}, {', '.join(cells)}
  FROM silver WHERE uf IS NOT NULL AND regiao IS NOT NULL AND tipo_escola IS NOT NULL {where}
  GROUP BY {keys}
)"""


_GAP = _r1("nota_media_privada - nota_media_publica")

# Gold school gap: per state, rounded school-type means and the private minus public gap.
SCHOOL_GAP = f"""{_SILVER_WITH},
{_school_cells('uf, regiao')}
SELECT uf, regiao, nota_media_nao_informado, nota_media_privada, nota_media_publica, {_GAP} AS gap_privada_publica FROM g"""

# Gold school gap per exam year.
SCHOOL_GAP_BY_YEAR = f"""{_SILVER_WITH},
{_school_cells('ano, uf, regiao', 'AND ano IS NOT NULL')}
SELECT ano, uf, regiao, nota_media_nao_informado, nota_media_privada, nota_media_publica, {_GAP} AS gap_privada_publica FROM g"""

_YEARLY_MEANS = f"""m AS (
  SELECT ano, count(*) AS qtd_participantes,
         {_mean("CASE WHEN tipo_escola = 'Pública' THEN nota_matematica END")} AS media_publica,
         {_mean("CASE WHEN tipo_escola = 'Privada' THEN nota_matematica END")} AS media_privada,
         {_mean("CASE WHEN faixa_renda = 'Baixa renda' THEN nota_matematica END")} AS media_renda_baixa,
         {_mean("CASE WHEN faixa_renda = 'Alta renda' THEN nota_matematica END")} AS media_renda_alta
  FROM silver WHERE ano IS NOT NULL GROUP BY ano
)"""

# Per exam year: rows and four conditional, unrounded mathematics means.
YEARLY_MATH_MEANS = f"""{_SILVER_WITH},
{_YEARLY_MEANS}
SELECT * FROM m"""

_YEARLY_GAPS_CTE = f"""{_YEARLY_MEANS},
y AS (
  SELECT ano, qtd_participantes, {_r1('media_publica')} AS nota_media_publica,
         {_r1('media_privada')} AS nota_media_privada,
         {_r1('media_privada - media_publica')} AS gap_escola_privada_publica,
         {_r1('media_renda_baixa')} AS nota_media_renda_baixa, {_r1('media_renda_alta')} AS nota_media_renda_alta,
         {_r1('media_renda_alta - media_renda_baixa')} AS gap_renda_alta_baixa
  FROM m
)"""

# Gold yearly gaps: school and income mathematics means and gaps per year.
YEARLY_GAPS = f"""{_SILVER_WITH},
{_YEARLY_GAPS_CTE}
SELECT * FROM y"""

# Count and unrounded mathematics and essay means per state, region and school type.
STATE_SCHOOL_MEANS = f"""{_SILVER_WITH}
SELECT uf, regiao, tipo_escola, count(numero_inscricao) AS qtd_participantes,
       {_mean('nota_matematica')} AS nota_media_matematica, {_mean('nota_redacao')} AS nota_media_redacao
FROM silver WHERE uf IS NOT NULL AND regiao IS NOT NULL AND tipo_escola IS NOT NULL
GROUP BY uf, regiao, tipo_escola"""

# Per state: unrounded school-type cells wide, with the private minus public gap.
STATE_SCHOOL_PIVOT = f"""{_SILVER_WITH},
gm AS (
  SELECT uf, regiao, tipo_escola, ({_mean('nota_matematica')} + {_mean('nota_redacao')}) / 2.0 AS cell
  FROM silver WHERE uf IS NOT NULL AND regiao IS NOT NULL AND tipo_escola IS NOT NULL
  GROUP BY uf, regiao, tipo_escola
),
w AS (
  SELECT uf, regiao,
         max(CASE WHEN tipo_escola = '{M.NOT_STATED}' THEN cell END) AS media_nao_informado,
         max(CASE WHEN tipo_escola = 'Privada' THEN cell END) AS media_privada,
         max(CASE WHEN tipo_escola = 'Pública' THEN cell END) AS media_publica
  FROM gm GROUP BY uf, regiao
)
SELECT *, media_privada - media_publica AS gap FROM w"""

_SCHOOL_GAP_CTE = f"""{_school_cells('uf, regiao')},
sg AS (SELECT uf, regiao, nota_media_nao_informado, nota_media_privada, nota_media_publica,
              {_GAP} AS gap_privada_publica FROM g)"""

_GAP_MEAN_ALL = (
    "(CAST(SUM(CAST(gap_privada_publica AS DECIMAL(18,6))) OVER () AS DOUBLE) / COUNT(gap_privada_publica) OVER ())"
)
_GAP_MEAN_REGION = (
    "(CAST(SUM(CAST(gap_privada_publica AS DECIMAL(18,6))) OVER (PARTITION BY regiao) AS DOUBLE)"
    " / COUNT(gap_privada_publica) OVER (PARTITION BY regiao))"
)

# Per region: school measures grouped by region and the plain mean of its states' gaps.
REGION_INDICATORS = f"""{_SILVER_WITH},
{_SCHOOL_GAP_CTE},
{_school_cells('regiao').replace('g AS (', 'rg AS (', 1)},
sm AS (SELECT regiao AS r, {_r_away(_mean('gap_privada_publica'), 2)} AS gap_medio_estados FROM sg GROUP BY regiao)
SELECT rg.regiao, nota_media_nao_informado, nota_media_privada, nota_media_publica,
       {_GAP} AS gap_privada_publica, gap_medio_estados
FROM rg LEFT JOIN sm ON rg.regiao = sm.r"""

_ORD = _case("faixa_renda", _BAND_ORDINAL)

# Gold income rows with the declared band ordinal.
INCOME_BAND_ORDER = f"""{_SILVER_WITH},
g AS (SELECT faixa_renda, {_INCOME_AGG} FROM silver GROUP BY faixa_renda),
gi AS (SELECT {_INCOME_OUT} FROM g)
SELECT faixa_renda, qtd_participantes, CAST({_ORD} AS INTEGER) AS ordem_renda FROM gi"""

_GOLD_INCOME_CTE = f"""g AS (SELECT faixa_renda, {_INCOME_AGG} FROM silver GROUP BY faixa_renda),
gi AS (SELECT {_INCOME_OUT} FROM g)"""

# States by gap, descending, missing gaps last.
STATES_BY_GAP = f"""{_SILVER_WITH},
{_SCHOOL_GAP_CTE}
SELECT uf, regiao, gap_privada_publica FROM sg"""

_MEAN5 = "(nota_ciencias_natureza + nota_ciencias_humanas + nota_linguagens + nota_matematica + nota_redacao) / 5.0"

# Per Silver row: unrounded mean of the five subject scores.
CANDIDATE_MEANS = f"""{_SILVER_WITH}
SELECT batch_year, numero_inscricao, {_MEAN5} AS nota_media FROM silver"""

# Candidate means rounded to one decimal, ties to even.
CANDIDATE_MEANS_ONE_DECIMAL = f"""{_SILVER_WITH}
SELECT batch_year, numero_inscricao, {_r1(_MEAN5)} AS nota_media_1 FROM silver"""

# Candidate means rounded to two decimals, ties away from zero.
CANDIDATE_MEANS_TWO_DECIMALS = f"""{_SILVER_WITH}
SELECT batch_year, numero_inscricao, {_r_away(_MEAN5, 2)} AS nota_media_2 FROM silver"""

# Top ten candidates per batch year by mean score, ties by registration number.
TOP_CANDIDATES = f"""{_SILVER_WITH},
t AS (SELECT batch_year, numero_inscricao, uf, {_MEAN5} AS nota_media FROM silver),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_year ORDER BY nota_media DESC, numero_inscricao) AS INTEGER) AS posicao FROM t)
SELECT batch_year, posicao, numero_inscricao, uf, nota_media FROM r WHERE posicao <= 10"""

# Rows before and after Silver per batch year, and percent kept.
SILVER_RETENTION = f"""{_SILVER_WITH},
b AS (SELECT batch_year, count(*) AS linhas_antes FROM lines GROUP BY batch_year),
a AS (SELECT batch_year, count(*) AS linhas_depois FROM silver GROUP BY batch_year)
SELECT b.batch_year, linhas_antes, CAST(coalesce(linhas_depois, 0) AS BIGINT) AS linhas_depois,
       CASE WHEN linhas_antes > 0 THEN {_r1('100.0 * coalesce(linhas_depois, 0) / linhas_antes')} ELSE 0.0 END AS pct_retido
FROM b LEFT JOIN a ON b.batch_year IS NOT DISTINCT FROM a.batch_year"""

# First raw line per batch year and registration number by delivery order.
FIRST_RAW_LINES = f"""WITH {_LINES},
r AS (SELECT *, row_number() OVER (PARTITION BY batch_year, NU_INSCRICAO ORDER BY delivered_at, source_file, line_no) AS rn FROM lines)
SELECT batch_year, {', '.join(M.RAW_COLUMNS)}, source_file, line_no, delivered_at FROM r WHERE rn = 1"""

# Income band per distinct raw income code, with line counts.
INCOME_BAND_CODES = f"""SELECT Q006, {_case('Q006', _CODE_TO_BAND, "'" + M.NOT_STATED + "'")} AS faixa_renda, count(*) AS linhas
FROM exam_raw GROUP BY Q006"""

# Income description per distinct raw income code, with line counts.
INCOME_DESCRIPTION_CODES = f"""SELECT Q006, {_case('Q006', M.INCOME_DESCRIPTIONS)} AS renda_descricao, count(*) AS linhas
FROM exam_raw GROUP BY Q006"""

# Region per distinct raw state code, with line counts.
STATE_REGION_CODES = f"""SELECT SG_UF_PROVA, {_case('SG_UF_PROVA', M.STATE_REGIONS)} AS regiao, count(*) AS linhas
FROM exam_raw GROUP BY SG_UF_PROVA"""

# School type per distinct typed school code, with line counts.
SCHOOL_TYPE_CODES = f"""WITH t AS (SELECT {_whole('TP_ESCOLA')} AS tipo_escola_codigo FROM exam_raw)
SELECT tipo_escola_codigo, {_case('tipo_escola_codigo', M.SCHOOL_TYPES)} AS tipo_escola, count(*) AS linhas
FROM t GROUP BY tipo_escola_codigo"""

# Both raw layouts stacked by column name.
STACKED_LAYOUTS = f"SELECT {_STACKED} FROM (SELECT * FROM exam_raw UNION ALL BY NAME SELECT * FROM exam_raw_wide)"

# Lines of 2021 to 2023 from listed files, with their batch year.
RAW_YEARS = f"""WITH {_LINES}
SELECT * FROM lines WHERE batch_year IN (2021, 2022, 2023)"""

# The five raw scores typed leniently.
RAW_SCORES_TYPED = f"""SELECT source_file, line_no, {_dbl('NU_NOTA_CN')} AS nota_ciencias_natureza,
       {_dbl('NU_NOTA_CH')} AS nota_ciencias_humanas, {_dbl('NU_NOTA_LC')} AS nota_linguagens,
       {_dbl('NU_NOTA_MT')} AS nota_matematica, {_dbl('NU_NOTA_REDACAO')} AS nota_redacao
FROM exam_raw"""

# Year, school and status codes typed leniently as whole numbers.
RAW_CODES_TYPED = f"""SELECT source_file, line_no, {_whole('NU_ANO')} AS ano, {_whole('TP_ESCOLA')} AS tipo_escola_codigo,
       {_whole('TP_STATUS_REDACAO')} AS status_redacao_codigo
FROM exam_raw"""

# Raw lines whose five scores all parse.
COMPLETE_RAW_LINES = "SELECT * FROM exam_raw WHERE " + " AND ".join(f"{_dbl(c)} IS NOT NULL" for c in M.RAW_SCORE_COLUMNS)

# Raw lines with essay status 1.
VALID_STATUS_LINES = f"SELECT * FROM exam_raw WHERE {_whole('TP_STATUS_REDACAO')} = 1"

_NN = " + ".join(f"(CASE WHEN {_dbl(c)} IS NOT NULL THEN 1 ELSE 0 END)" for c in M.RAW_SCORE_COLUMNS)
_SUM = " + ".join(f"coalesce({_dbl(c)}, 0.0)" for c in M.RAW_SCORE_COLUMNS)

# Mean of the parsable scores of each raw line.
RAW_ROW_MEANS = f"""SELECT source_file, line_no,
       CASE WHEN ({_NN}) > 0 THEN ({_SUM}) / CAST(({_NN}) AS DOUBLE) END AS media_disponivel,
       CAST({_NN} AS INTEGER) AS n_notas
FROM exam_raw"""

# Listed columns plus presence columns of the wide layout.
WIDE_PRESENCE_COLUMNS = (
    "SELECT NU_INSCRICAO, source_file, line_no, TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT "
    "FROM exam_raw_wide"
)

# Wide layout with the eleven raw columns renamed, in table order.
WIDE_RENAMED = (
    "SELECT NU_INSCRICAO AS numero_inscricao, NU_ANO AS ano, CO_MUNICIPIO_PROVA, SG_UF_PROVA AS uf, "
    "TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT, TP_ESCOLA AS tipo_escola_codigo, "
    "TP_STATUS_REDACAO AS status_redacao_codigo, NU_NOTA_CN AS nota_ciencias_natureza, "
    "NU_NOTA_CH AS nota_ciencias_humanas, NU_NOTA_LC AS nota_linguagens, NU_NOTA_MT AS nota_matematica, "
    "NU_NOTA_REDACAO AS nota_redacao, Q006 AS renda_codigo, source_file, line_no, delivered_at FROM exam_raw_wide"
)

# Total Silver rows and the sorted distinct years.
SILVER_SUMMARY = f"""{_SILVER_WITH}
SELECT count(*) AS linhas, list_sort(list(DISTINCT ano) FILTER (WHERE ano IS NOT NULL)) AS anos FROM silver"""

_RANKED_GAPS = f"""{_SILVER_WITH},
{_SCHOOL_GAP_CTE}"""

# National rank of states by gap.
STATE_GAP_RANK = f"""{_RANKED_GAPS}
SELECT uf, gap_privada_publica, CAST(rank() OVER (ORDER BY gap_privada_publica DESC NULLS LAST) AS BIGINT) AS ranking FROM sg"""

# Rank of states by gap within their region.
STATE_GAP_RANK_IN_REGION = f"""{_RANKED_GAPS}
SELECT uf, regiao, gap_privada_publica,
       CAST(rank() OVER (PARTITION BY regiao ORDER BY gap_privada_publica DESC NULLS LAST) AS BIGINT) AS ranking_regiao FROM sg"""

# Unweighted mean gap of each state's region.
REGION_MEAN_GAP = f"""{_RANKED_GAPS}
SELECT uf, regiao, {_GAP_MEAN_REGION} AS gap_medio_regiao FROM sg"""

# Each state's gap minus the unweighted national mean.
STATE_GAP_DEVIATION = f"""{_RANKED_GAPS}
SELECT uf, gap_privada_publica - {_GAP_MEAN_ALL} AS desvio FROM sg"""

# State report: ranks, regional mean and national deviation, two decimals.
STATE_REPORT = f"""{_RANKED_GAPS}
SELECT uf, regiao, nota_media_publica, nota_media_privada, gap_privada_publica,
       CAST(rank() OVER (ORDER BY gap_privada_publica DESC NULLS LAST) AS BIGINT) AS ranking_gap_nacional,
       CAST(rank() OVER (PARTITION BY regiao ORDER BY gap_privada_publica DESC NULLS LAST) AS BIGINT) AS ranking_gap_na_regiao,
       {_r_away(_GAP_MEAN_REGION, 2)} AS gap_medio_da_regiao,
       {_r_away('gap_privada_publica - ' + _GAP_MEAN_ALL, 2)} AS desvio_vs_media_nacional
FROM sg"""

# Top ten states by gap (ties at the tenth place may pick either state).
TOP_STATES_CHART = f"""{_RANKED_GAPS}
SELECT uf, regiao, gap_privada_publica FROM sg WHERE gap_privada_publica IS NOT NULL
ORDER BY gap_privada_publica DESC, uf LIMIT 10"""

_TREND_WITH = f"""{_SILVER_WITH},
{_YEARLY_GAPS_CTE}"""

# Yearly school gap change from the previous year.
SCHOOL_GAP_CHANGE = f"""{_TREND_WITH}
SELECT ano, gap_escola_privada_publica,
       gap_escola_privada_publica - lag(gap_escola_privada_publica) OVER (ORDER BY ano) AS variacao FROM y"""

# First year's school gap on every year.
SCHOOL_GAP_BASELINE = f"""{_TREND_WITH}
SELECT ano, first_value(gap_escola_privada_publica) OVER (ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS gap_ano_base FROM y"""

# School gap change since the first year.
SCHOOL_GAP_SINCE_BASE = f"""{_TREND_WITH}
SELECT ano, gap_escola_privada_publica - first_value(gap_escola_privada_publica)
       OVER (ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS variacao_acumulada FROM y"""

# Trend report: changes from the previous year, base year gap and change since.
TREND_REPORT = f"""{_TREND_WITH}
SELECT *,
  gap_escola_privada_publica - lag(gap_escola_privada_publica) OVER (ORDER BY ano) AS variacao_gap_escola_vs_ano_anterior,
  gap_renda_alta_baixa - lag(gap_renda_alta_baixa) OVER (ORDER BY ano) AS variacao_gap_renda_vs_ano_anterior,
  first_value(gap_escola_privada_publica) OVER (ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS gap_escola_ano_base,
  gap_escola_privada_publica - first_value(gap_escola_privada_publica)
    OVER (ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS variacao_acumulada_desde_ano_base
FROM y"""

# Trend chart: the two gap series by year, long form.
GAP_TREND_CHART = f"""{_TREND_WITH}
SELECT ano, 'Gap Escola' AS serie, gap_escola_privada_publica AS gap FROM y
UNION ALL SELECT ano, 'Gap Renda' AS serie, gap_renda_alta_baixa AS gap FROM y"""

_INCOME_WITH = f"""{_SILVER_WITH},
{_GOLD_INCOME_CTE}"""

# Income chart: overall mean of the five known bands.
INCOME_CHART = f"""{_INCOME_WITH}
SELECT faixa_renda, nota_media_geral FROM gi WHERE faixa_renda IS NOT NULL"""

# Each band's share of all candidates, unrounded.
BAND_SHARES = f"""{_INCOME_WITH}
SELECT faixa_renda, qtd_participantes,
       CAST(100.0 AS DOUBLE) * CAST(qtd_participantes AS DOUBLE) / CAST(SUM(qtd_participantes) OVER () AS DOUBLE) AS pct
FROM gi"""

# Income report: rank, steps, gap to the lowest band and share of candidates.
INCOME_REPORT = f"""{_INCOME_WITH},
o AS (SELECT *, {_ORD} AS ordem FROM gi)
SELECT faixa_renda, qtd_participantes, nota_media_geral,
       CAST(rank() OVER (ORDER BY nota_media_geral DESC NULLS LAST) AS BIGINT) AS ranking_desempenho,
       {_r_away('nota_media_geral - lag(nota_media_geral) OVER (ORDER BY ordem NULLS LAST)', 2)} AS variacao_vs_faixa_anterior,
       {_r_away('nota_media_geral - first_value(nota_media_geral) OVER (ORDER BY ordem NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)', 2)} AS gap_vs_faixa_mais_baixa,
       CAST(floor((2000 * CAST(qtd_participantes AS HUGEINT) + SUM(qtd_participantes) OVER ()) / (2 * SUM(qtd_participantes) OVER ())) AS DOUBLE) / 10.0 AS pct_do_total_participantes
FROM o"""

# Per file: declared against received lines and a status.
DELIVERY_CHECK = f"""WITH l AS ({STACKED_LAYOUTS}),
rcv AS (SELECT source_file, count(DISTINCT line_no) AS linhas_recebidas, count(*) AS linhas_totais FROM l GROUP BY source_file),
j AS (
  SELECT coalesce(d.source_file, rcv.source_file) AS source_file, d.exam_year, d.layout, d.declared_rows,
         CAST(coalesce(linhas_recebidas, 0) AS BIGINT) AS linhas_recebidas, CAST(coalesce(linhas_totais, 0) AS BIGINT) AS linhas_totais
  FROM exam_deliveries d FULL OUTER JOIN rcv ON d.source_file = rcv.source_file
)
SELECT *, CASE WHEN layout IS NULL THEN 'unlisted' WHEN linhas_totais = 0 THEN 'missing'
               WHEN linhas_recebidas = declared_rows THEN 'ok' ELSE 'mismatch' END AS situacao
FROM j"""


def _profile_field(f: str) -> str:
    return f"""SELECT batch_year, '{f}' AS campo,
         CAST(sum(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulos,
         CAST(sum(CASE WHEN {f} IS NOT NULL AND trim({f}, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS vazios,
         CAST(sum(CASE WHEN regexp_full_match(trim({f}, ' '), '{_NUM}') THEN 1 ELSE 0 END) AS BIGINT) AS numericos,
         CAST(sum(CASE WHEN {f} IS NOT NULL AND trim({f}, ' ') <> '' AND NOT regexp_full_match(trim({f}, ' '), '{_NUM}') THEN 1 ELSE 0 END) AS BIGINT) AS outros
  FROM lines GROUP BY batch_year"""


_PROFILED = ["NU_ANO", "TP_ESCOLA", *M.RAW_SCORE_COLUMNS, "TP_STATUS_REDACAO"]

# Per batch year and field: null, empty, numeric and other values.
RAW_FIELD_PROFILE = f"WITH {_LINES}\n" + "\nUNION ALL\n".join(_profile_field(f) for f in _PROFILED)

_REJECT_TYPED = f"""t AS (
  SELECT l.*,
         ({' AND '.join(f'{_dbl(c)} IS NOT NULL' for c in M.RAW_SCORE_COLUMNS)}) AS complete,
         coalesce({_whole('TP_STATUS_REDACAO')} = 1, false) AS status_ok
  FROM lines l
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_year, NU_INSCRICAO, complete AND status_ok
                               ORDER BY delivered_at, source_file, line_no) AS rn
  FROM t
)"""

# Every raw line that Silver drops, with the first rule it failed.
SILVER_REJECTS = f"""WITH {_LINES},
{_REJECT_TYPED}
SELECT {', '.join(M.RAW_COLUMNS)}, source_file, line_no, delivered_at, batch_year,
       CASE WHEN NOT complete THEN 'incomplete_scores' WHEN NOT status_ok THEN 'invalid_essay_status' ELSE 'duplicate' END AS motivo
FROM r WHERE NOT (complete AND status_ok) OR rn > 1"""

# Latest valid row per batch year and registration number.
SILVER_LATEST_ROWS = f"WITH {_LINES},\n{_silver_ctes(direction='DESC')}\nSELECT * FROM silver"

# Silver with batch year 2022 rebuilt from its lines delivered before the cutoff.
SILVER_REWRITE_2022 = f"""WITH {_LINES},
kept AS (SELECT * FROM lines WHERE batch_year IS DISTINCT FROM 2022 OR delivered_at < TIMESTAMP '{REPLAY_CUTOFF}'),
{_silver_ctes('kept')}
SELECT * FROM silver"""

# Silver of 2021 to 2023 after rerunning 2023 from all lines (others as of the cutoff).
SILVER_AFTER_REPROCESS_2023 = f"""WITH {_LINES},
kept AS (SELECT * FROM lines WHERE batch_year IN (2021, 2022, 2023)
         AND (batch_year = 2023 OR delivered_at < TIMESTAMP '{REPLAY_CUTOFF}')),
{_silver_ctes('kept')}
SELECT * FROM silver"""

# Silver of the default years.
SILVER_DEFAULT_YEARS = f"{_SILVER_WITH}\nSELECT * FROM silver WHERE batch_year IN (2021, 2022, 2023)"

# Rows and score sums of Silver per batch year, exam year, state, school type and income band.
SILVER_SUMS = f"""{_SILVER_WITH}
SELECT batch_year, ano, uf, tipo_escola, faixa_renda, count(*) AS qtd_participantes,
       {", ".join(f"CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) AS {c.replace('nota_', 'soma_', 1)}" for c in M.SCORES)}
FROM silver GROUP BY ALL"""

# Silver published for 2021 and 2023 as of 1 March 2024 and then for 2022 from all lines, after a refresh that failed.
SILVER_AS_PUBLISHED = f"""WITH {_LINES},
kept AS (SELECT * FROM lines WHERE batch_year IN (2021, 2022, 2023)
         AND (batch_year = 2022 OR delivered_at < TIMESTAMP '2024-03-01')),
{_silver_ctes('kept')}
SELECT * FROM silver"""

# The stored school gap read back by path.
SCHOOL_GAP_BY_PATH = f"""{_RANKED_GAPS}
SELECT uf, regiao, nota_media_publica, nota_media_privada, gap_privada_publica FROM sg"""

# Every raw line cast to text.
RAW_AS_TEXT = f"""SELECT {', '.join(M.RAW_COLUMNS)}, source_file, CAST(line_no AS VARCHAR) AS line_no,
       CAST(delivered_at AS VARCHAR) AS delivered_at FROM exam_raw"""

# Per state and year: school gap, change from the previous year and since the first.
STATE_GAP_TREND = f"""{_SILVER_WITH},
{_school_cells('ano, uf, regiao', 'AND ano IS NOT NULL')},
sy AS (SELECT ano, uf, regiao, {_GAP} AS gap_privada_publica FROM g)
SELECT uf, regiao, ano, gap_privada_publica,
       gap_privada_publica - lag(gap_privada_publica) OVER (PARTITION BY uf ORDER BY ano) AS variacao_vs_ano_anterior,
       gap_privada_publica - first_value(gap_privada_publica) OVER (PARTITION BY uf ORDER BY ano
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS variacao_desde_primeiro_ano
FROM sy"""

_CITY_CELLS = _school_cells("uf, regiao, CO_MUNICIPIO_PROVA", "AND CO_MUNICIPIO_PROVA IS NOT NULL").replace(
    "SELECT uf, regiao, CO_MUNICIPIO_PROVA, ", "SELECT uf, regiao, CO_MUNICIPIO_PROVA, count(numero_inscricao) AS qtd_participantes, ", 1
)

# Per exam city: candidates, school-type means and the gap.
CITY_SCHOOL_GAP = f"""{_SILVER_WITH},
{_CITY_CELLS}
SELECT uf, regiao, CO_MUNICIPIO_PROVA, qtd_participantes, nota_media_nao_informado, nota_media_privada,
       nota_media_publica, {_GAP} AS gap_privada_publica FROM g"""


def _missed(cols) -> str:
    return "(" + " AND ".join(f"NOT coalesce(regexp_full_match(trim({c}, ' '), '{_NUM}'), false)" for c in cols) + ")"


# Per batch year: candidates by the exam day that left them without scores.
ABSENCE_BY_DAY = f"""WITH {_LINES},
r AS (SELECT *, row_number() OVER (PARTITION BY batch_year, NU_INSCRICAO ORDER BY delivered_at, source_file, line_no) AS rn FROM lines),
f AS (SELECT batch_year, {_missed(['NU_NOTA_CH', 'NU_NOTA_LC', 'NU_NOTA_REDACAO'])} AS d1, {_missed(['NU_NOTA_CN', 'NU_NOTA_MT'])} AS d2 FROM r WHERE rn = 1)
SELECT batch_year, count(*) AS candidatos,
       CAST(sum(CASE WHEN NOT d1 AND NOT d2 THEN 1 ELSE 0 END) AS BIGINT) AS presentes_dois_dias,
       CAST(sum(CASE WHEN d1 AND NOT d2 THEN 1 ELSE 0 END) AS BIGINT) AS ausentes_dia1,
       CAST(sum(CASE WHEN NOT d1 AND d2 THEN 1 ELSE 0 END) AS BIGINT) AS ausentes_dia2,
       CAST(sum(CASE WHEN d1 AND d2 THEN 1 ELSE 0 END) AS BIGINT) AS ausentes_dois_dias
FROM f GROUP BY batch_year"""

# Regional indicators per exam year.
REGION_INDICATORS_BY_YEAR = f"""{_SILVER_WITH},
{_school_cells('ano, uf, regiao', 'AND ano IS NOT NULL')},
sy AS (SELECT ano, uf, regiao, {_GAP} AS gap_privada_publica FROM g),
{_school_cells('ano, regiao', 'AND ano IS NOT NULL').replace('g AS (', 'rg AS (', 1)},
sm AS (SELECT ano AS y, regiao AS r, {_r_away(_mean('gap_privada_publica'), 2)} AS gap_medio_estados FROM sy GROUP BY ano, regiao)
SELECT rg.ano, rg.regiao, nota_media_nao_informado, nota_media_privada, nota_media_publica,
       {_GAP} AS gap_privada_publica, gap_medio_estados
FROM rg LEFT JOIN sm ON rg.ano = sm.y AND rg.regiao = sm.r"""

# Per batch year, subject and presence code of the wide layout: lines with and without a numeric score.
PRESENCE_VS_SCORES = f"""WITH w AS (
  SELECT r.*, CAST(d.exam_year AS INTEGER) AS batch_year
  FROM exam_raw_wide r LEFT JOIN exam_deliveries d ON r.source_file = d.source_file
)
SELECT batch_year, 'CN' AS materia, TP_PRESENCA_CN AS presenca, count(*) AS linhas,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_CN, ' '), '{_NUM}'), false) THEN 1 ELSE 0 END) AS BIGINT) AS com_nota,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_CN, ' '), '{_NUM}'), false) THEN 0 ELSE 1 END) AS BIGINT) AS sem_nota
  FROM w GROUP BY batch_year, TP_PRESENCA_CN
UNION ALL
SELECT batch_year, 'CH' AS materia, TP_PRESENCA_CH AS presenca, count(*) AS linhas,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_CH, ' '), '{_NUM}'), false) THEN 1 ELSE 0 END) AS BIGINT) AS com_nota,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_CH, ' '), '{_NUM}'), false) THEN 0 ELSE 1 END) AS BIGINT) AS sem_nota
  FROM w GROUP BY batch_year, TP_PRESENCA_CH
UNION ALL
SELECT batch_year, 'LC' AS materia, TP_PRESENCA_LC AS presenca, count(*) AS linhas,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_LC, ' '), '{_NUM}'), false) THEN 1 ELSE 0 END) AS BIGINT) AS com_nota,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_LC, ' '), '{_NUM}'), false) THEN 0 ELSE 1 END) AS BIGINT) AS sem_nota
  FROM w GROUP BY batch_year, TP_PRESENCA_LC
UNION ALL
SELECT batch_year, 'MT' AS materia, TP_PRESENCA_MT AS presenca, count(*) AS linhas,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_MT, ' '), '{_NUM}'), false) THEN 1 ELSE 0 END) AS BIGINT) AS com_nota,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(trim(NU_NOTA_MT, ' '), '{_NUM}'), false) THEN 0 ELSE 1 END) AS BIGINT) AS sem_nota
  FROM w GROUP BY batch_year, TP_PRESENCA_MT"""

# Each candidate's rank and percentile by rounded mean, in the batch year and in its state.
CANDIDATE_PLACES = f"""{_SILVER_WITH},
t AS (SELECT batch_year, numero_inscricao, uf, {_r_away(_MEAN5, 2)} AS nota_media FROM silver),
p AS (SELECT *, rank() OVER (PARTITION BY batch_year ORDER BY nota_media DESC) AS posicao,
         rank() OVER (PARTITION BY batch_year ORDER BY nota_media) - 1 AS lower_all,
         count(*) OVER (PARTITION BY batch_year) AS n_all,
         rank() OVER (PARTITION BY batch_year, uf ORDER BY nota_media DESC) AS rank_uf,
         rank() OVER (PARTITION BY batch_year, uf ORDER BY nota_media) - 1 AS lower_uf,
         count(*) OVER (PARTITION BY batch_year, uf) AS n_uf FROM t)
SELECT batch_year, numero_inscricao, uf, nota_media, posicao, 100.0::DOUBLE * lower_all / n_all AS percentil,
       CASE WHEN uf IS NOT NULL THEN rank_uf END AS posicao_uf,
       CASE WHEN uf IS NOT NULL THEN 100.0::DOUBLE * lower_uf / n_uf END AS percentil_uf FROM p"""

# Per exam year: the school gap in mathematics, from the rows themselves, and its two parts.
SCHOOL_GAP_PARTS = f"""{_SILVER_WITH},
s AS (SELECT ano, faixa_renda, tipo_escola = '{M.PRIVATE}' AS priv, nota_matematica AS x FROM silver
      WHERE ano IS NOT NULL AND tipo_escola IN ('{M.PRIVATE}', '{M.PUBLIC}') AND faixa_renda <> '{M.NOT_STATED}'),
both_types AS (SELECT ano, faixa_renda FROM s GROUP BY ALL HAVING count(DISTINCT priv) = 2),
u AS (SELECT s.* FROM s JOIN both_types USING (ano, faixa_renda)),
years AS (SELECT ano, count(*) AS n, avg(x) FILTER (priv) - avg(x) FILTER (NOT priv) AS gap,
                 count(*) FILTER (priv) AS np, count(*) FILTER (NOT priv) AS nq FROM u GROUP BY ano),
b AS (SELECT ano, faixa_renda, avg(x) FILTER (priv) AS mp, avg(x) FILTER (NOT priv) AS mq,
             count(*) FILTER (priv) AS bp, count(*) FILTER (NOT priv) AS bq FROM u GROUP BY ALL)
SELECT ano, any_value(n) AS qtd_participantes, any_value(gap) AS gap_total,
       sum((bp / np - bq / nq) * (mp + mq) / 2) AS gap_por_renda,
       sum((mp - mq) * (bp / np + bq / nq) / 2) AS gap_por_escola
FROM b JOIN years USING (ano) GROUP BY ano"""


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


# Raw state, income and school codes outside the dictionaries, per batch year.
UNLISTED_CODES = f"""WITH {_LINES},
c AS (
  SELECT batch_year, delivered_at, 'SG_UF_PROVA' AS campo, SG_UF_PROVA AS codigo FROM lines WHERE SG_UF_PROVA NOT IN {_in(M.STATE_REGIONS)}
  UNION ALL SELECT batch_year, delivered_at, 'Q006', Q006 FROM lines WHERE Q006 NOT IN {_in(M.INCOME_DESCRIPTIONS)}
  UNION ALL SELECT batch_year, delivered_at, 'TP_ESCOLA', TP_ESCOLA FROM lines
            WHERE TP_ESCOLA IS NOT NULL AND coalesce({_whole('TP_ESCOLA')} NOT IN (1, 2, 3), true)
),
g AS (SELECT batch_year, campo, codigo, count(*) AS linhas, min(delivered_at) AS primeira_entrega FROM c GROUP BY ALL)
SELECT batch_year, campo, codigo, linhas,
       100.0::DOUBLE * linhas / (SELECT count(*) FROM lines l WHERE l.batch_year IS NOT DISTINCT FROM g.batch_year) AS pct_linhas,
       primeira_entrega,
       CASE WHEN batch_year IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM g e WHERE e.campo = g.campo AND e.codigo = g.codigo AND e.batch_year < g.batch_year) END AS novo
FROM g"""

# Per exam city and batch year: candidates' mean beside the latest census of the city's schools.
CITY_RESOURCES = f"""{_SILVER_WITH},
c AS (SELECT batch_year, CO_MUNICIPIO_PROVA, count(*) AS qtd_participantes, avg({_MEAN5}) AS nota_media
      FROM silver WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY ALL),
latest AS (SELECT * FROM school_census
           QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY updated_at DESC) = 1),
e AS (SELECT NU_ANO_CENSO, CO_MUNICIPIO, count(*) AS escolas, CAST(sum(QT_MAT_MED) AS BIGINT) AS alunos,
             sum(QT_MAT_MED) FILTER (TP_DEPENDENCIA = 4) AS p, sum(QT_MAT_MED) FILTER (IN_LABORATORIO_CIENCIAS = 1) AS l,
             sum(QT_MAT_MED) FILTER (IN_INTERNET = 1) AS i FROM latest WHERE QT_MAT_MED > 0 GROUP BY ALL)
SELECT batch_year, CO_MUNICIPIO_PROVA, qtd_participantes, nota_media, coalesce(escolas, 0) AS escolas, coalesce(alunos, 0) AS alunos,
       CASE WHEN alunos > 0 THEN 100.0::DOUBLE * coalesce(p, 0) / alunos END AS pct_alunos_privada,
       CASE WHEN alunos > 0 THEN 100.0::DOUBLE * coalesce(l, 0) / alunos END AS pct_alunos_laboratorio,
       CASE WHEN alunos > 0 THEN 100.0::DOUBLE * coalesce(i, 0) / alunos END AS pct_alunos_internet
FROM c LEFT JOIN e ON batch_year = NU_ANO_CENSO AND CO_MUNICIPIO_PROVA = CO_MUNICIPIO"""

_VERSIONED = ", ".join(["ano", "uf", "tipo_escola_codigo", "renda_codigo", *M.SCORES])

# Dated versions of every candidate's valid results.
CANDIDATE_VERSIONS = f"""WITH {_LINES},
{_TYPED.format(src='lines')},
{_VALID},
d AS (SELECT * FROM valid QUALIFY row_number() OVER (
        PARTITION BY batch_year, numero_inscricao, delivered_at ORDER BY source_file DESC, line_no DESC) = 1),
o AS (SELECT *, lag(row({_VERSIONED})) OVER k AS before, row_number() OVER k AS nth FROM d
      WINDOW k AS (PARTITION BY batch_year, numero_inscricao ORDER BY delivered_at)),
v AS (SELECT * FROM o WHERE nth = 1 OR row({_VERSIONED}) IS DISTINCT FROM before)
SELECT batch_year, numero_inscricao, row_number() OVER k AS versao, delivered_at AS valido_desde,
       lead(delivered_at) OVER k AS valido_ate, {_VERSIONED}
FROM v WINDOW k AS (PARTITION BY batch_year, numero_inscricao ORDER BY delivered_at)"""

_RELEASE_PLACES = ["CO_MUNICIPIO_PROVA", "uf", "regiao", "'*'"]


def _release_steps() -> str:
    steps, left = [], "silver"
    for i, place in enumerate(_RELEASE_PLACES, 1):
        steps.append(f"""g{i} AS (SELECT *, count(*) OVER (PARTITION BY batch_year, tipo_escola, faixa_renda, {place}) >= 10
                 AND {place} IS NOT NULL AS out{i} FROM {left}),
l{i} AS (SELECT * FROM g{i} WHERE NOT out{i})""")
        left = f"l{i}"
    return ",\n".join(steps)


# Results at the finest place where at least ten alike candidates are left.
OPEN_RESULTS = f"{_SILVER_WITH},\n{_release_steps()}\n" + "\nUNION ALL\n".join(
    f"""SELECT batch_year, tipo_escola, faixa_renda, {i} AS nivel, {'NULL' if i == 4 else place} AS local,
       nota_ciencias_natureza, nota_ciencias_humanas, nota_linguagens, nota_matematica, nota_redacao FROM g{i} WHERE out{i}"""
    for i, place in enumerate(_RELEASE_PLACES, 1)
)

_SUBJECT_ORDER = "['CN', 'CH', 'LC', 'MT', 'REDACAO']"
_SUBJECT_SCORES = ", ".join(_dbl(f"NU_NOTA_{s}") for s in ("CN", "CH", "LC", "MT", "REDACAO"))

# Distance of each file's scores from the year's other files, at every score of the year.
FILE_SCORE_DRIFT = f"""WITH raw AS (
  SELECT DISTINCT ON (wide, source_file, line_no) * FROM
    (SELECT false AS wide, * FROM exam_raw UNION ALL BY NAME SELECT true AS wide, * FROM exam_raw_wide)),
p AS (SELECT source_file, CAST(exam_year AS INTEGER) AS batch_year, unnest({_SUBJECT_ORDER}) AS materia, unnest([{_SUBJECT_SCORES}]) AS x
      FROM raw JOIN exam_deliveries USING (source_file) WHERE exam_year IS NOT NULL),
files AS (SELECT source_file, batch_year, materia, count(x) AS n, avg(x) AS m FROM p GROUP BY ALL),
grid AS (SELECT DISTINCT batch_year, x FROM p WHERE x IS NOT NULL),
c AS (SELECT source_file, materia, x, count(*) AS k FROM p WHERE x IS NOT NULL GROUP BY ALL),
own AS (SELECT f.source_file, f.batch_year, f.materia, g.x, f.n,
               sum(coalesce(c.k, 0)) OVER (PARTITION BY f.source_file, f.materia ORDER BY g.x) AS k
        FROM files f JOIN grid g USING (batch_year) LEFT JOIN c ON c.source_file = f.source_file AND c.materia = f.materia AND c.x = g.x),
years AS (SELECT batch_year, materia, x, sum(n) AS n, sum(k) AS k FROM own GROUP BY ALL),
rest AS (SELECT o.source_file, o.materia, o.x, y.n - o.n AS n, y.k - o.k AS k FROM own o JOIN years y USING (batch_year, materia, x)),
d AS (SELECT o.source_file, o.materia, r.materia AS other, max(abs(o.k * r.n - r.k * o.n)::DOUBLE / (o.n * r.n)) AS d
      FROM own o JOIN rest r ON r.source_file = o.source_file AND r.x = o.x WHERE o.n > 0 AND r.n > 0 GROUP BY ALL),
near AS (SELECT DISTINCT ON (source_file, materia) source_file, materia, other FROM d
         ORDER BY source_file, materia, d, other <> materia, list_position({_SUBJECT_ORDER}, other))
SELECT f.source_file, f.batch_year, f.materia, f.n AS qtd_notas, f.m AS nota_media, d.d AS distancia, near.other AS materia_mais_proxima
FROM files f LEFT JOIN d ON d.source_file = f.source_file AND d.materia = f.materia AND d.other = f.materia
LEFT JOIN near ON near.source_file = f.source_file AND near.materia = f.materia"""
