"""The travel star: the arrivals fact, its code tables and cities, loaded together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.codes import VISA_CODES, code_tables
from starmart.operators.immigration import arrivals_fact, city_demographics_wide
from starmart.operators.loaders import Warehouse
from starmart.operators.quality import require_rows
from starmart.plans.exploration import PRIMARY_LABEL_FILE
from starmart.sources.tables import read_table
from starmart.specs import ColumnSpec, TableSpec

_CODES = (ColumnSpec("code", T.StringType()), ColumnSpec("label", T.StringType()))
#: Per code table: the label file's block and the columns of the fact that it explains.
CODE_TABLES = {
    "countries": ("i94cntyl", ("citizenship_code", "residence_code")),
    "ports": ("i94prtl", ("port_code",)),
    "modes": ("i94model", ("mode_code",)),
    "states": ("i94addrl", ("state_code",)),
    "visas": (None, ("visa_code",)),
}


def unknown_codes(arrivals: DataFrame, codes: dict[str, DataFrame]) -> dict[str, int]:
    """Per code table, the arrivals with a code that the table lacks.

    Arrivals are counted per combination of codes first; only these few
    combinations meet the code tables.
    """
    columns = [c for _, used in CODE_TABLES.values() for c in used]
    combinations = arrivals.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(
        F.count(F.lit(1)).alias("arrivals"))
    for name, (_, used) in CODE_TABLES.items():
        for column in used:
            known = codes[name].select(F.col("code").alias(column), F.lit(True).alias(f"{column}_known")).distinct()
            combinations = combinations.join(known, column, "left")

    def unknown(used: tuple[str, ...]) -> F.Column:
        missing = F.lit(False)
        for column in used:
            missing = missing | (F.col(column).isNotNull() & F.col(f"{column}_known").isNull())
        return missing
    counts = combinations.agg(*[F.sum(F.when(unknown(used), F.col("arrivals")).otherwise(0)).alias(name)
                                for name, (_, used) in CODE_TABLES.items()]).first()
    return {name: counts[name] or 0 for name in CODE_TABLES}


def build_arrivals_star(wh: Warehouse, immigration: DataFrame, label_files: DataFrame,
                        demographics: DataFrame, label_file: str = PRIMARY_LABEL_FILE) -> DataFrame:
    """Replace all seven tables in one step, unless one of them would be empty.

    Returns per table its rows and, for code tables, the arrivals whose code it
    does not explain.  Such arrivals are kept.
    """
    def spec(name: str, rows: DataFrame) -> TableSpec:
        return TableSpec(name, tuple(ColumnSpec(f.name, f.dataType) for f in rows.schema.fields))

    spark = wh.spark
    labels = code_tables(label_files.where(F.col("file_name") == label_file))
    facts, cities = arrivals_fact(immigration), city_demographics_wide(demographics)
    tables = {"arrivals": wh.prepare(spec("arrivals", facts), facts)}
    for name, (block, _) in CODE_TABLES.items():
        rows = (labels.where(F.col("domain") == block).select("code", "label") if block
                else spark.createDataFrame(VISA_CODES, "code string, label string"))
        tables[name] = wh.prepare(TableSpec(name, _CODES), rows)
    tables["cities"] = wh.prepare(spec("cities", cities), cities)

    counts = require_rows(spark, [(name, p.rows) for name, p in tables.items()]).collect()
    unknown = unknown_codes(tables["arrivals"].rows, {name: tables[name].rows for name in CODE_TABLES})
    wh.publish(replacing=tables.values())
    return spark.createDataFrame([(name, rows, unknown.get(name)) for name, rows in counts],
                                 "table_name string, row_count bigint, unknown_arrivals bigint")


def build_arrivals_star_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the travel star from the raw tables."""
    return build_arrivals_star(Warehouse(spark), read_table(spark, root, "immigration"),
                               read_table(spark, root, "label_files"), read_table(spark, root, "city_demographics"))
