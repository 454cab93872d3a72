"""Small raw records built in tests: a base row and variations of it (all values made up)."""

from __future__ import annotations

from pyspark.sql import types as T

from tenderlake import preset

BASE = dict.fromkeys(preset.SOURCE_COLUMNS) | {
    "CODIGO_PROCESO": "AGUAS-CM-2024-000000417",
    "CODIGO_UNIDAD_COMPRA": "731",
    "UNIDAD_COMPRA": "  Oficina de Aguas del Norte",
    "MODALIDAD": "Compra Menor",
    "CARATULA": "Tubería y válvulas para tres acueductos",
    "ESTADO_PROCESO": "Adjudicado",
    "MONEDA": "DOP",
    "MONTO_ESTIMADO": "86250.75",
    "FECHA_PUBLICACION": "2024-08-09",
    "HORA_PUBLICACION": "3:45 PM",
    "DIRIGIDO_MIPYMES": "no",
    "DIRIGIDO_MIPYMES_MUJERES": "Sí",
    "OBJETO_PROCESO": "Obras",
    "COMPRA_VERDE": " si ",
    "COMPRA_CONJUNTA": "No",
    "URL": "https://compras.invalid/417",
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in preset.SOURCE_COLUMNS])


def raw_frame(spark, *changes: dict, partitions: int = 1):
    """Raw records: one per dict of changes applied to the base row."""
    rows = [tuple({**BASE, **c}.get(k) for k in preset.SOURCE_COLUMNS) for c in (changes or ({},))]
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(partitions)


def explained(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
