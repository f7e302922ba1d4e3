"""Run stored SQL texts against the community tables.

The tables are registered as session temporary views under their own
names and the text runs through ``spark.sql`` with named parameters, so a
stored query gets the same Catalyst plan as the DataFrame operators
(parameters are bound as literals, keeping filters pushable).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ..tables import STORED, Tables


def stored_sql(name: str) -> str:
    """The text of a stored plan shipped with the library (``plans/<name>.sql``)."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def register_tables(spark: SparkSession, base: str, names: tuple[str, ...] = STORED) -> None:
    t = Tables(spark, base)
    for name in names:
        getattr(t, name).createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, base: str, text: str, params: dict | None = None) -> DataFrame:
    """Register the tables under ``base`` as views and run ``text`` with ``params``."""
    register_tables(spark, base)
    return spark.sql(text, args=params or {})
