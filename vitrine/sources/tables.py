"""Typed readers for the raw tables.

Every raw table is read with a declared schema, so a file written by another
exporter with slightly different physical types still loads as the types the
jobs expect, and Spark never has to infer anything.  Column names are kept
exactly as the source systems spell them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the raw exports, by table name.
SCHEMAS: dict[str, str] = {
    # tyre web shop: carts left before checkout and their lookups
    "carts": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_code string, "
        "p_guid string, p_totalprice double, p_user bigint, p_deliveryaddress bigint, "
        "p_paymentmode double, p_paymentinfo bigint, p_site bigint, p_statusinfo string, "
        "p_name string"
    ),
    "cart_entries": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_order bigint, "
        "p_entrynumber int, p_product double, p_quantity double, p_baseprice double, "
        "p_totalprice double"
    ),
    "addresses": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_owner bigint, "
        "p_region bigint, p_postalcode string, p_town string, p_streetname string, "
        "p_streetnumber string"
    ),
    "shop_users": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_uid string, p_name string"
    ),
    "payment_infos": "PK bigint, createdTS timestamp_ntz, p_user bigint, p_installments int",
    "payment_modes": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_code string, "
        "p_name string, p_active boolean"
    ),
    "sites": "ITEMPK bigint, LANGPK bigint, p_name string",
    "state_regions": (
        "PK bigint, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_isocode string, "
        "p_isocodeshort string, p_country bigint"
    ),
    # internal league
    "teams": "Time_id bigint, Time_nome string",
    "games": (
        "Jogo_id bigint, Time_mandante bigint, Time_visitante bigint, Gols_mandante int, "
        "Gols_Visitante int, Data_jogo timestamp_ntz"
    ),
    # seller commission payments
    "commissions": (
        "pagamento_id bigint, comprador string, vendedor string, dataPgto string, valor float"
    ),
    # staff and their managers
    "employees": "id bigint, nome string, salario int, lider_id bigint",
}

SHOP_TABLES = (
    "carts",
    "cart_entries",
    "addresses",
    "payment_infos",
    "shop_users",
    "payment_modes",
    "sites",
    "state_regions",
)


def table_path(base: str, name: str) -> str:
    """Location of raw table ``name`` under ``base`` (one Parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def with_arrival(df: DataFrame) -> DataFrame:
    """Add the arrival position of each row: its file and its index in the file.

    Raw exports are written in arrival order, so among versions of a key
    with the same timestamp the later row is the later write.  Both values
    come from the file scan's hidden metadata; no data column is read.
    """
    return df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Raw table ``name`` with its arrival position (see ``with_arrival``)."""
    return with_arrival(read_table(spark, base, name))


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or folder, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    schema: str | None = None,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read delimited text with a header line.

    With ``schema`` the columns are typed as declared (values that do not
    parse become NULL); without it Spark infers the types, which costs an
    extra pass over the files and should be avoided on large inputs.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", timestamp_format)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
