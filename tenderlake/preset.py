"""Procurement presets: column contracts, tokens, thresholds and placeholders.

Every operator takes its columns and thresholds as arguments; these are the
defaults for the national procurement portal's export and its warehouse.
"""

from __future__ import annotations

# The 18 columns of the portal's CSV export, in export order (the source contract).
SOURCE_COLUMNS = [
    "CODIGO_PROCESO",
    "CODIGO_UNIDAD_COMPRA",
    "UNIDAD_COMPRA",
    "MODALIDAD",
    "TIPO_EXCEPCION",
    "CARATULA",
    "ESTADO_PROCESO",
    "MONEDA",
    "MONTO_ESTIMADO",
    "FECHA_PUBLICACION",
    "HORA_PUBLICACION",
    "DIRIGIDO_MIPYMES",
    "DIRIGIDO_MIPYMES_MUJERES",
    "OBJETO_PROCESO",
    "DECRETO_PRESIDENCIAL",
    "COMPRA_VERDE",
    "COMPRA_CONJUNTA",
    "URL",
]

# Calendar parts that cleaning derives from the publication date.
CALENDAR_COLUMNS = ["YEAR", "MONTH", "QUARTER"]

# The cleaned-file and staging contract: the source columns, then the calendar parts.
PROCESSED_COLUMNS = SOURCE_COLUMNS + CALENDAR_COLUMNS

# The four policy flags (small business, women-led small business, green, joint purchase).
FLAG_COLUMNS = [
    "DIRIGIDO_MIPYMES",
    "DIRIGIDO_MIPYMES_MUJERES",
    "COMPRA_VERDE",
    "COMPRA_CONJUNTA",
]

CODE = "CODIGO_PROCESO"
UNIT_CODE = "CODIGO_UNIDAD_COMPRA"
UNIT_NAME = "UNIDAD_COMPRA"
MODALITY = "MODALIDAD"
EXCEPTION_TYPE = "TIPO_EXCEPCION"
STATUS = "ESTADO_PROCESO"
CURRENCY = "MONEDA"
AMOUNT = "MONTO_ESTIMADO"
PUBLISHED = "FECHA_PUBLICACION"
OBJECT = "OBJETO_PROCESO"
EXTRACTED_AT = "EXTRACTED_AT"

# Missing-value tokens of the CSV export, matched exactly, before trimming and case-sensitively
# (the default missing-value markers of common CSV readers).
NA_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Unicode white space stripped from both ends of text: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Flag tokens after stripping and upper-casing: these mean yes, this means no.
FLAG_TRUE_TOKENS = ["SI", "SÍ"]
FLAG_FALSE_TOKENS = ["NO"]

# A plain number (optional sign, digits with optional point, optional exponent) or an infinity.
AMOUNT_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"
# A date written yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

# Amounts at or above this ceiling (in their own currency) are treated as data-entry errors.
AMOUNT_CEILING = 100_000_000_000

BASE_CURRENCY = "DOP"

# Reasons recorded for a removed row, checked in this order.
REASON_NULL = "Null amount"
REASON_NEGATIVE = "Negative amount"
REASON_EXTREME = "Extreme amount (>=100B)"

# Dimension placeholders for a missing natural value.
UNSPECIFIED = "No especificado"
UNKNOWN_STATUS = "Desconocido"
UNIT_NAME_MAX_CHARS = 500

# Warehouse table names.
STAGING_TABLE = "Staging_Procurement"
UNIT_TABLE = "Dim_Purchasing_Unit"
MODALITY_TABLE = "Dim_Modality"
STATUS_TABLE = "Dim_Process_Status"
FACT_TABLE = "Fact_Procurement"
WAREHOUSE_TABLES = [STAGING_TABLE, UNIT_TABLE, MODALITY_TABLE, STATUS_TABLE, FACT_TABLE]
# Beside each star: the rows that could not become fact rows.
LEFT_OUT_TABLE = "Rows_Left_Out"

# Fact flag columns, in fact order, with the cleaned column each comes from.
FACT_FLAGS = {
    "Is_MiPymes": "DIRIGIDO_MIPYMES",
    "Is_MiPymes_Women": "DIRIGIDO_MIPYMES_MUJERES",
    "Is_Green_Purchase": "COMPRA_VERDE",
    "Is_Joint_Purchase": "COMPRA_CONJUNTA",
}

# Rows per JDBC batch when exporting staging to an external database.
JDBC_BATCH_ROWS = 10_000
