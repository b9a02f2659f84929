"""Exam microdata model: column names, code dictionaries and layer schemas.

The raw column names are the interface of the delivered files and are kept
as delivered. Everything that is specific to the exam lives here, so that the
operators in ``strata.operators`` stay generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw candidate columns of the base file layout, in delivery order.
RAW_COLUMNS = [
    "NU_INSCRICAO",
    "NU_ANO",
    "SG_UF_PROVA",
    "TP_ESCOLA",
    "Q006",
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "NU_NOTA_REDACAO",
    "TP_STATUS_REDACAO",
]

# Candidate columns that only the later, wide file layout carries.
WIDE_ONLY_COLUMNS = [
    "CO_MUNICIPIO_PROVA",
    "TP_PRESENCA_CN",
    "TP_PRESENCA_CH",
    "TP_PRESENCA_LC",
    "TP_PRESENCA_MT",
]

# Where a raw line came from: file name, line number (header is line 1), delivery time.
PROVENANCE_COLUMNS = ["source_file", "line_no", "delivered_at"]

CANDIDATE_COLUMNS = RAW_COLUMNS + WIDE_ONLY_COLUMNS
STACKED_COLUMNS = CANDIDATE_COLUMNS + PROVENANCE_COLUMNS

RAW_SCORE_COLUMNS = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]
RAW_CODE_COLUMNS = ["NU_ANO", "TP_ESCOLA", "TP_STATUS_REDACAO"]

# Raw name -> Silver name.
SILVER_NAMES = {
    "NU_INSCRICAO": "numero_inscricao",
    "NU_ANO": "ano",
    "SG_UF_PROVA": "uf",
    "TP_ESCOLA": "tipo_escola_codigo",
    "Q006": "renda_codigo",
    "NU_NOTA_CN": "nota_ciencias_natureza",
    "NU_NOTA_CH": "nota_ciencias_humanas",
    "NU_NOTA_LC": "nota_linguagens",
    "NU_NOTA_MT": "nota_matematica",
    "NU_NOTA_REDACAO": "nota_redacao",
    "TP_STATUS_REDACAO": "status_redacao_codigo",
}

ID = "numero_inscricao"
YEAR = "ano"
STATE = "uf"
REGION = "regiao"
SCHOOL = "tipo_escola"
BAND = "faixa_renda"
STATUS = "status_redacao_codigo"
SCORES = [
    "nota_ciencias_natureza",
    "nota_ciencias_humanas",
    "nota_linguagens",
    "nota_matematica",
    "nota_redacao",
]
MATH = "nota_matematica"
ESSAY = "nota_redacao"
INTEGER_CODES = ["ano", "tipo_escola_codigo", "status_redacao_codigo"]
VALID_ESSAY_STATUS = 1

# The batch is one exam year, taken from the delivery manifest.
BATCH = "batch_year"
# Delivery order that decides which of several lines of one candidate comes first.
DELIVERY_ORDER = ["delivered_at", "source_file", "line_no"]

# Audit columns stamped at ingestion.
AUDIT_COLUMNS = ["_source", "_ingested_at", "_file_hash"]
DEFAULT_SOURCE_TAG = "sintetico"

NOT_STATED = "Não informado"

# Broad family-income bands in their declared order (ordinal 1 to 5), with the
# questionnaire codes each one covers; any other code is NOT_STATED.
INCOME_BANDS = [
    ("Baixa renda", ["A", "B", "C"]),
    ("Média-baixa renda", ["D", "E", "F", "G"]),
    ("Média renda", ["H", "I", "J", "K"]),
    ("Média-alta renda", ["L", "M", "N"]),
    ("Alta renda", ["O", "P", "Q"]),
]
BAND_LABELS = [label for label, _ in INCOME_BANDS]
LOW_INCOME = "Baixa renda"
HIGH_INCOME = "Alta renda"

# Monthly family income described by each questionnaire code (Q006), A to Q.
INCOME_DESCRIPTIONS = {
    "A": "Nenhuma renda",
    "B": "Até R$ 1.320,00",
    "C": "De R$ 1.320,01 até R$ 1.980,00",
    "D": "De R$ 1.980,01 até R$ 2.640,00",
    "E": "De R$ 2.640,01 até R$ 3.300,00",
    "F": "De R$ 3.300,01 até R$ 3.960,00",
    "G": "De R$ 3.960,01 até R$ 5.280,00",
    "H": "De R$ 5.280,01 até R$ 6.600,00",
    "I": "De R$ 6.600,01 até R$ 7.920,00",
    "J": "De R$ 7.920,01 até R$ 9.240,00",
    "K": "De R$ 9.240,01 até R$ 10.560,00",
    "L": "De R$ 10.560,01 até R$ 11.880,00",
    "M": "De R$ 11.880,01 até R$ 13.200,00",
    "N": "De R$ 13.200,01 até R$ 15.840,00",
    "O": "De R$ 15.840,01 até R$ 19.800,00",
    "P": "De R$ 19.800,01 até R$ 26.400,00",
    "Q": "Mais de R$ 26.400,00",
}

# School type by typed school code.
SCHOOL_TYPES = {1: "Não informado", 2: "Pública", 3: "Privada"}
PUBLIC = "Pública"
PRIVATE = "Privada"

# Macro-region of each of the 27 federative units.
REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
STATE_REGIONS = {uf: region for region, states in REGION_STATES.items() for uf in states}

# Gold table names.
GOLD_INCOME = "gold_nota_media_por_renda"
GOLD_SCHOOL = "gold_publica_vs_privada_uf"
GOLD_YEARLY = "gold_evolucao_gap_anual"
GOLD_CITY = "gold_recursos_por_municipio"
DEFAULT_YEARS = (2021, 2022, 2023)


def _text(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


PROVENANCE_FIELDS = [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("delivered_at", T.TimestampNTZType(), True),
]

# Declared schemas of the two delivered layouts: every candidate field is text.
BASE_LAYOUT = T.StructType(_text(RAW_COLUMNS) + PROVENANCE_FIELDS)
WIDE_LAYOUT = T.StructType(_text(CANDIDATE_COLUMNS) + PROVENANCE_FIELDS)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("exam_year", T.IntegerType(), True),
        T.StructField("layout", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)
