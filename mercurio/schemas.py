"""Declared schemas of the raw inputs and the typed outputs."""

from pyspark.sql import types as T

RAW_CLIENTES = T.StructType([
    T.StructField("cliente_id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("data_cadastro", T.StringType()),
    T.StructField("segmento", T.StringType()),
    T.StructField("dt", T.DateType()),
])

RAW_PRODUTOS = T.StructType([
    T.StructField("produto_id", T.LongType()),
    T.StructField("nome_produto", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("preco_tabela", T.StringType()),
    T.StructField("ativo", T.StringType()),
    T.StructField("dt", T.DateType()),
])

RAW_ITENS_PEDIDO = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("pedido_id", T.LongType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("produto_id", T.LongType()),
    T.StructField("data_item", T.StringType()),
    T.StructField("quantidade", T.LongType()),
    T.StructField("valor_unitario", T.DoubleType()),
    T.StructField("dt", T.DateType()),
])

LANDED_API_PAGES = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("dt", T.DateType()),
    T.StructField("body", T.StringType()),
])

API_REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

LANDED_PRICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

LOAD_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("rows_reported", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "raw_clientes": RAW_CLIENTES,
    "raw_produtos": RAW_PRODUTOS,
    "raw_itens_pedido": RAW_ITENS_PEDIDO,
    "landed_api_pages": LANDED_API_PAGES,
    "api_request_log": API_REQUEST_LOG,
    "landed_price_pages": LANDED_PRICE_PAGES,
    "load_reports": LOAD_REPORTS,
}

# Money: prices at scale 9, line revenue and sums at full precision.
PRICE = T.DecimalType(24, 9)
MONEY = T.DecimalType(38, 9)

# One row of a flattened API envelope, as landed in the raw orders table.
RAW_PEDIDOS_API = T.StructType([
    T.StructField("pedido_id", T.LongType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("produto_id", T.LongType()),
    T.StructField("data_pedido", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("quantidade", T.LongType()),
    T.StructField("valor_unitario", T.DoubleType()),
    T.StructField("_source_page", T.IntegerType()),
    T.StructField("dt", T.DateType()),
])

# One extracted competitor quote.
QUOTE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("produto_nome", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("preco", T.DoubleType()),
    T.StructField("concorrente", T.StringType()),
    T.StructField("disponibilidade", T.StringType()),
    T.StructField("_parser_strategy", T.StringType()),
])
