"""The ledger of regulator filings and its analyst-facing views.

Amounts are kept as filed: in local currency, and in thousands for Chile and Peru.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain import lines
from primaledger.domain.countries import COUNTRIES
from primaledger.feeds import mexico
from primaledger.functions.formulas import literal, millions
from primaledger.functions.lookups import lookup
from primaledger.operators.rows import with_columns, alias_columns, profile
from primaledger.operators.vocabulary import with_accounts
from primaledger.storage import input_bytes

LEDGER_SCHEMA = {
    "pais": "string",
    "regulador": "string",
    "empresa": "string",
    "id_empresa": "string",
    "periodo": "date",
    "anio": "int",
    "mes": "int",
    "trimestre": "int",
    "frecuencia": "string",
    "lob_source": "string",
    "lob_l1_en": "string",
    "lob_l1_es": "string",
    "lob_l2_en": "string",
    "is_total_lob": "boolean",
    "cuenta_source": "string",
    "cuenta_code": "string",
    "cuenta_group": "string",
    "cuenta_en": "string",
    "valor": "double",
    "moneda": "string",
    "fuente_tabla": "string",
}
LINEAGE_COLUMNS = ("lob_source", "cuenta_source", "fuente_tabla")
PERIOD_COLUMNS = ("periodo", "mes", "trimestre", "frecuencia")
ANNUAL_KEY = [
    name
    for name in LEDGER_SCHEMA
    if name not in (*LINEAGE_COLUMNS, *PERIOD_COLUMNS, "valor")
]
# An amount takes about ten bytes on disk, but several hundred in each aggregate's memory with its annual key.
INPUT_BYTES_PER_TASK = 4 << 20

# Each country's filing frequency, and the table its filings are loaded into.
FREQUENCIES = {
    "AR": "trimestral",
    "CL": "trimestral",
    "CO": "mensual",
    "MX": "anual",
    "PE": "anual",
}
SOURCE_TABLES = {
    "AR": "ssn_balances",
    "CL": "cmf_fecu",
    "CO": "silver_sfc_formato_290",
    "MX": "gold_cnsf_estado_resultados",
    "PE": "sbs_boletin_s345",
}
CHILEAN_GENERAL_INSURERS = "CIAS. DE SEGUROS GENERALES"
COLOMBIAN_COMPANY_CODE_PATTERN = "^[0-9]{2}-[0-9]{2,3}"

REPORTABLE_FILTER = "cuenta_code IS NOT NULL AND valor != 0"

# Written in SQL because the catalog stores the detail view as a definition, not a materialised copy of the ledger.
DETAIL_VIEW_SQL = f"""
    SELECT {", ".join(name for name in LEDGER_SCHEMA if name not in LINEAGE_COLUMNS)},
           {millions("valor")} AS valor_mm,
           CASE frecuencia
               WHEN 'anual' THEN CAST(anio AS string)
               WHEN 'trimestral' THEN concat(anio, '-Q', trimestre)
               WHEN 'mensual' THEN concat(anio, IF(mes BETWEEN 0 AND 9, '-0', '-'), mes)
               ELSE CAST(periodo AS string)
           END AS periodo_label,
           'Local currency: do not add amounts across countries.' AS moneda_nota
    FROM {{ledger}}
    WHERE {REPORTABLE_FILTER}
"""


def _conform_to_schema(
    df: DataFrame, country: str, **columns: Column | str
) -> DataFrame:
    """Conform ``df`` to the ledger schema.

    Values come from, in order of precedence: ``columns``, the columns of ``df``, the country's defaults, or null.
    """
    df = with_columns(df, **columns)
    if "lob_l1_es" not in df.columns:
        df = df.withColumn("lob_l1_es", lookup("lob_l1_en", lines.SPANISH_NAMES))
    defaults = {
        "pais": country,
        "regulador": COUNTRIES[country].regulator,
        "moneda": COUNTRIES[country].currency_local,
        "frecuencia": FREQUENCIES[country],
        "fuente_tabla": SOURCE_TABLES[country],
        "is_total_lob": False,
    }
    exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in LEDGER_SCHEMA.items()
    }
    exprs |= {name: literal(value) for name, value in defaults.items()} | {
        name: name for name in df.columns
    }
    return df.selectExpr(*(f"{exprs[name]} AS {name}" for name in LEDGER_SCHEMA))


def from_mexico(income: DataFrame) -> DataFrame:
    """Convert year-end income by level-1 line of business to ledger rows, keeping the statement's own accounts."""
    return _conform_to_schema(mexico.select_year_end_lines(income), "MX")


def from_peru(premiums: DataFrame, account_map: DataFrame) -> DataFrame:
    """Convert annual premiums by line of business to ledger rows. Unmapped accounts fall back to the source label."""
    return _conform_to_schema(
        with_accounts(premiums, account_map, "pe", "cuenta"),
        "PE",
        periodo="fecha_corte",
        mes="12",
        trimestre="4",
        lob_source=F.concat_ws(" / ", "lob_l1", "lob_l2"),
        lob_l1_en=lookup("lob_l1", lines.PERUVIAN_SECTIONS, default=lines.PORTFOLIO),
        lob_l2_en=lookup("lob_l2", lines.PERUVIAN_SUBSECTIONS),
        is_total_lob=F.col("lob_l1") == "TOTAL",
        cuenta_source="cuenta",
        cuenta_code=F.coalesce("cuenta_code", "cuenta"),
        cuenta_group=F.lit("Premium Flow"),
        cuenta_en=F.coalesce("cuenta_en", "cuenta"),
    )


def colombian_company() -> Column:
    """Return the Colombian company name with the regulator's code prefix removed."""
    return F.regexp_replace(
        "nombre_entidad", rf"(?U){COLOMBIAN_COMPANY_CODE_PATTERN}\s+", ""
    )


def from_colombia(amounts: DataFrame, account_map: DataFrame) -> DataFrame:
    """Convert monthly amounts for mapped accounts to ledger rows, splitting the company's code from its name."""
    return _conform_to_schema(
        with_accounts(amounts, account_map, "co", "nombre_subcuenta", how="inner"),
        "CO",
        empresa=colombian_company(),
        id_empresa=F.regexp_extract(
            "nombre_entidad", COLOMBIAN_COMPANY_CODE_PATTERN, 0
        ),
        anio="ano",
        lob_source=F.concat_ws(" / ", "lob_group", "ramo"),
        lob_l1_en="lob_group",
        cuenta_source="nombre_subcuenta",
    )


def from_chile(statements: DataFrame, account_map: DataFrame) -> DataFrame:
    """Convert quarterly amounts for mapped accounts to ledger rows.

    A company writes either general or life insurance, never both, so its type determines the line of business.
    """
    return _conform_to_schema(
        with_accounts(
            statements.filter("valor IS NOT NULL"),
            account_map,
            "cl",
            "cuenta",
            how="inner",
        ),
        "CL",
        empresa="razon_social",
        id_empresa="rut",
        periodo="fecha_corte",
        anio="ano",
        lob_source="tipo_compania",
        lob_l1_en=lookup(
            "tipo_compania",
            {CHILEAN_GENERAL_INSURERS: lines.GENERAL},
            default=lines.LIFE,
        ),
        cuenta_source="descripcion",
        cuenta_en="descripcion",
    )


def from_argentina(balances: DataFrame, account_map: DataFrame) -> DataFrame:
    """Convert non-zero quarterly amounts for mapped accounts to ledger rows, by line of business."""
    return _conform_to_schema(
        with_accounts(
            balances.filter("importe != 0"), account_map, "ar", "cuenta_id", how="inner"
        ),
        "AR",
        id_empresa=F.col("cia_id").cast("string"),
        periodo="fecha_corte",
        lob_source="subramo",
        cuenta_source="cuenta",
        valor="importe",
    )


def detail(ledger: DataFrame) -> DataFrame:
    """Return rows with an account and a non-zero amount, adding the amount in millions, period label and currency note."""
    return ledger.sparkSession.sql(DETAIL_VIEW_SQL, ledger=ledger)


def aggregate_by_year(ledger: DataFrame) -> DataFrame:
    """Compute annual totals by company, line of business and account.

    All periods in a year are summed, even for balances and year-to-date figures; ``n_periodos`` is the period count.

    Rows are shuffled once, before aggregation, with a partition count scaled to the input size. By default Spark sizes
    tasks by compressed bytes, so each task would hold millions of wide, high-cardinality keys.
    """
    shuffle_partitions = int(
        ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    amounts = ledger.filter(REPORTABLE_FILTER).select(*ANNUAL_KEY, "periodo", "valor")
    repartitioned_df = amounts.repartition(
        max(shuffle_partitions, -(-input_bytes(amounts) // INPUT_BYTES_PER_TASK)),
        *ANNUAL_KEY,
    )
    # Pre-aggregating by period avoids a distinct count, so both steps are hash aggregates.
    period_totals = repartitioned_df.groupBy(*ANNUAL_KEY, "periodo").agg(
        *alias_columns(valor="sum(valor)")
    )
    return period_totals.groupBy(*ANNUAL_KEY).agg(
        *alias_columns(
            valor="sum(valor)",
            valor_mm=millions("sum(valor)"),
            n_periodos="count(periodo)",
            periodo_inicio="min(periodo)",
            periodo_fin="max(periodo)",
        )
    )


def summarise_coverage(
    ledger: DataFrame, by: tuple[str, ...] = ("pais", "anio")
) -> DataFrame:
    """Count the ledger's rows, companies, accounts, lines of business and periods to spot gaps after a load."""
    distinct_cols = {
        "n_companies": "empresa",
        "n_accounts": "cuenta_code",
        "n_lobs": "lob_l1_en",
        "n_periods": "periodo",
    }
    coverage_df = profile(ledger, [*by, "moneda"], distinct_cols, period="periodo")
    return coverage_df.select(
        *(name for name in coverage_df.columns if name != "moneda"), "moneda"
    )
