"""Names for the stored layers in the session catalog.

SQL users query Bronze, Silver, quarantine and the run log by name. The
tables are external Parquet tables over the warehouse folders: creating them
is idempotent (``IF NOT EXISTS``), the run log is created empty with its ten
columns when absent, and partitions and cached file listings are refreshed
so writes made by path after registration are visible through the names.
"""

from __future__ import annotations

from farebox import schemas as S
from farebox.plans.warehouse import Warehouse
from farebox.session import path_exists

LAYER_NAMES = {
    "bronze_taxi_trips": ("bronze", S.BRONZE_SCHEMA),
    "silver_taxi_trips": ("silver", S.SILVER_SCHEMA),
    "quarantine_taxi_trips": ("quarantine", S.QUARANTINE_SCHEMA),
}

STAR_NAMES = {
    "fact_trips": ("fact", S.FACT_SCHEMA),
    "dim_location": ("dim_location", S.DIM_LOCATION_SCHEMA),
}


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(wh: Warehouse, qualified: str) -> str:
    rows = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def register_tables(wh: Warehouse, database: str | None = None, star: bool = False) -> dict[str, str]:
    """Create (if absent) and refresh the layer names; returns name -> qualified name.

    With ``star`` the fact and the location dimension get names too. The tables
    need not be written yet.
    """
    spark = wh.spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.path('catalog')}'")
    prefix = f"`{database}`." if database else ""
    out = {}
    for name, (table, schema) in (LAYER_NAMES | (STAR_NAMES if star else {})).items():
        qualified, path = f"{prefix}`{name}`", wh.path(table)
        create = f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet" + (
            " PARTITIONED BY (year, month)" if "year" in schema.names else "") + f" LOCATION '{path}'"
        spark.sql(create)
        if _location(wh, qualified).rpartition("/")[2] != path.rpartition("/")[2]:  # the table was replaced as a whole
            spark.sql(f"DROP TABLE {qualified}")
            spark.sql(create)
        out[name] = qualified
    runs = f"{prefix}`pipeline_runs`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} ({_ddl(S.RUN_LOG_SCHEMA)}) USING parquet "
              f"LOCATION '{wh.path('pipeline_runs')}'")
    out["pipeline_runs"] = runs
    refresh_tables(wh, out)
    return out


def refresh_tables(wh: Warehouse, names: dict[str, str]) -> None:
    """Make writes done by path visible through the registered names."""
    tables = LAYER_NAMES | STAR_NAMES
    for name, qualified in names.items():
        if name in tables and "year" in tables[name][1].names and path_exists(wh.spark, wh.path(tables[name][0])):
            wh.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        wh.spark.sql(f"REFRESH TABLE {qualified}")
