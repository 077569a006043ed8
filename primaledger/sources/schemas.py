"""Input table schemas. Explicit schemas avoid schema inference at planning time and are required for streaming."""

from primaledger.domain.lines import COLOMBIAN_LINES

AR_BALANCE_COLUMNS = (
    "cia_id",
    "cia_denominacion",
    "indice_tiempo",
    "subramo_id",
    "subramo_descripcion",
    "importe",
    "cuenta_id",
    "cuenta_descripcion",
)
CO_IDENTIFIERS = (
    "ano",
    "mes",
    "tipo_entidad",
    "codigo_entidad",
    "nombre_entidad",
    "unidad_de_captura",
    "nombre_unidad_de_captura",
    "subcuenta",
    "nombre_subcuenta",
)
CO_AMOUNTS = ("total", "subtotal_ramos", *COLOMBIAN_LINES)


def _string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


# Tables with one row per file: files that landed individually, and files from bulk deliveries.
FILE_TABLES = ("landed_files", "delivered_files")
FILE_SCHEMA = "file_path string, feed string, period_end date, landed_at timestamp_ntz, payload binary"

TABLES = {
    **dict.fromkeys(FILE_TABLES, FILE_SCHEMA),
    "sheet_cells": """
        file_path string, feed string, sheet string, sheet_idx int, row_no int, col_no int, cell_text string,
        cell_num double
    """,
    "provider_rows": """
        file_path string, feed string, row_no int, pais string, empresa string, codigo string, cuenta string,
        periodo string, anio string, ramo string, valor string, moneda string
    """,
    "ar_balances": f"file_path string, line_no int, {_string_schema(*AR_BALANCE_COLUMNS)}",
    "co_filings": f"file_path string, line_no int, {_string_schema('a_o', *CO_IDENTIFIERS[1:], *CO_AMOUNTS)}",
    "ec_ranking": """
        expediente bigint, anio int, posicion_general int, cia_imvalores int, id_estado_financiero bigint,
        cod_segmento int, ciiu_n1 string, ciiu_n6 string, situacion string, n_empleados bigint,
        ingresos_ventas double, activos double, patrimonio double, utilidad_neta double,
        impuesto_renta double, gastos_financieros double, liquidez_corriente double, end_activo double,
        apalancamiento double, rot_ventas double, margen_neto double, roe double, roa double
    """,
    "ec_directory": "expediente bigint, ruc string, nombre string, tipo string, provincia string",
    "mx_income": """
        entidad string, fecha_corte date, anio_corte int, operacion_original string, lob_group_global string,
        lob_level_1_en string, lob_level_1_es string, lob_level_2_en string, is_total boolean,
        descripcion_original string, business_concept_code string, business_concept_group string,
        business_concept_en string, importe double
    """,
    "annual_ledger": """
        vista string, pais string, empresa string, anio int, lob_source string, lob_l1_en string,
        lob_l1_es string, is_total_lob boolean, cuenta_code string, valor_usd double, valor_local double,
        fx_rate double, moneda_local string
    """,
    "insurer_groups": "empresa string, pais string, grupo string",
    "account_map": _string_schema(
        "vocabulary", "source_key", "cuenta_code", "cuenta_group", "cuenta_en"
    ),
    "bulletin_pages": "page_id bigint, issue int, fetched_at timestamp_ntz, html string",
}
