"""The vaccination record: its 40 source fields, silver types and JSON shapes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 fields of a dose record, in the order the search service writes them
# (the facility trade name is misspelled at the source and must stay so).
RECORD_FIELDS = [
    "estabelecimento_municipio_codigo",
    "estabelecimento_razaoSocial",
    "vacina_fabricante_referencia",
    "paciente_racaCor_valor",
    "estalecimento_noFantasia",
    "estabelecimento_municipio_nome",
    "vacina_grupoAtendimento_codigo",
    "estabelecimento_valor",
    "paciente_endereco_coPais",
    "vacina_descricao_dose",
    "vacina_nome",
    "data_importacao_rnds",
    "dt_deleted",
    "vacina_fabricante_nome",
    "@timestamp",
    "paciente_endereco_coIbgeMunicipio",
    "vacina_lote",
    "status",
    "vacina_grupoAtendimento_nome",
    "vacina_codigo",
    "paciente_id",
    "estabelecimento_uf",
    "id_sistema_origem",
    "paciente_enumSexoBiologico",
    "paciente_idade",
    "vacina_numDose",
    "vacina_dataAplicacao",
    "paciente_dataNascimento",
    "@version",
    "paciente_endereco_nmPais",
    "paciente_endereco_uf",
    "vacina_categoria_nome",
    "document_id",
    "sistema_origem",
    "paciente_endereco_cep",
    "paciente_racaCor_codigo",
    "paciente_nacionalidade_enumNacionalidade",
    "data_importacao_datalake",
    "paciente_endereco_nmMunicipio",
    "vacina_categoria_codigo",
]

# Typed fields of silver; every other field stays text.
LONG_FIELDS = [
    "estabelecimento_municipio_codigo",
    "vacina_grupoAtendimento_codigo",
    "estabelecimento_valor",
    "paciente_endereco_coIbgeMunicipio",
    "id_sistema_origem",
]
INT_FIELDS = [
    "paciente_endereco_coPais",
    "vacina_codigo",
    "paciente_idade",
    "vacina_numDose",
    "@version",
    "paciente_racaCor_codigo",
    "vacina_categoria_codigo",
]
TIMESTAMP_FIELDS = [
    "data_importacao_rnds",
    "@timestamp",
    "vacina_dataAplicacao",
    "data_importacao_datalake",
]
DATE_FIELDS = ["paciente_dataNascimento"]

# Source names that need backticks in SQL get plain silver names.
SILVER_RENAMES = {"@timestamp": "index_timestamp", "@version": "version"}

FIELD_TYPES: dict[str, T.DataType] = {
    **{f: T.LongType() for f in LONG_FIELDS},
    **{f: T.IntegerType() for f in INT_FIELDS},
    **{f: T.TimestampType() for f in TIMESTAMP_FIELDS},
    **{f: T.DateType() for f in DATE_FIELDS},
}

CAST_FIELDS = LONG_FIELDS + INT_FIELDS + TIMESTAMP_FIELDS + DATE_FIELDS


def silver_name(field: str) -> str:
    return SILVER_RENAMES.get(field, field)


SILVER_COLUMNS = [silver_name(f) for f in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

SILVER_SCHEMA = T.StructType([
    T.StructField(silver_name(f), FIELD_TYPES.get(f, T.StringType()), True) for f in RECORD_FIELDS
])

# A search hit. Sort values are kept as text: JSON numbers parse to their
# decimal text, so the epoch-millisecond cursor survives exactly.
HIT_SCHEMA = T.StructType([
    T.StructField("_index", T.StringType()),
    T.StructField("_type", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_score", T.StringType()),
    T.StructField("_source", RECORD_SCHEMA),
    T.StructField("sort", T.ArrayType(T.StringType())),
])

# A search response body, with each hit kept as its raw JSON text so that
# fields outside HIT_SCHEMA survive into bronze.
RESPONSE_RAW_HITS_SCHEMA = T.StructType([
    T.StructField("hits", T.StructType([
        T.StructField("hits", T.ArrayType(T.StringType())),
    ])),
])

# One bronze file line: {"id": [...]}; an element is a hit or an array of hits.
ENVELOPE_SCHEMA = T.StructType([T.StructField("id", T.ArrayType(T.StringType()))])

# The ingest tables. Their times are stored without a zone (UTC wall clock),
# which Spark reads as TIMESTAMP_NTZ.

# The fetched-hit feed as the ingest stores it.
DOSE_HITS_SCHEMA = T.StructType([
    T.StructField("hit_id", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("sort_values", T.ArrayType(T.StringType())),
    T.StructField("slice_day", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("source", RECORD_SCHEMA),
])

BRONZE_PAGES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("slice_day", T.DateType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("id", T.ArrayType(T.StringType())),
])

SEARCH_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("slice_day", T.DateType()),
    T.StructField("request_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("search_after", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

INGEST_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("slice_day", T.DateType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("last_cursor", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

# Declared schemas of the tables the jobs read by name.
TABLE_SCHEMAS = {
    "dose_hits": DOSE_HITS_SCHEMA,
    "bronze_pages": BRONZE_PAGES_SCHEMA,
    "search_responses": SEARCH_RESPONSES_SCHEMA,
    "busy_day_responses": SEARCH_RESPONSES_SCHEMA,
    "ingest_runs": INGEST_RUNS_SCHEMA,
}
