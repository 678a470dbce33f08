"""SQL views over Parquet directories, with an explicit schema and a file listing refreshed on every query."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.sources.files import Location


def build_live_relation(
    schema_dir: Location, schema: str, path: str | None, **options: str
) -> str:
    """Build a FROM-clause relation over the files at `path`, or an empty relation if there is no path.

    A relation with an explicit schema caches its first file listing indefinitely, while a path-based
    relation does not accept a schema. A Parquet `_common_metadata` summary file can supply the schema
    for all data files, so one is stored under `schema_dir` and read together with the data.
    """
    metadata_dir = schema_dir / hashlib.sha256(schema.encode()).hexdigest()[:16]
    metadata_file = metadata_dir / "_common_metadata"
    if not metadata_file.exists() or not metadata_file.size():
        footer = pa.BufferOutputStream()
        pq.write_metadata(to_arrow_schema(StructType.fromDDL(schema)), footer)
        metadata_file.write_bytes(footer.getvalue().to_pybytes())
    relation = f"parquet.`{metadata_dir.qualified().replace('`', '``')}`"
    options_sql = ", ".join(
        f"'{name}' = {_to_sql_literal(value)}"
        for name, value in {"path": path or "", **options}.items()
    )
    return f"{relation} WITH ({options_sql})" if path else relation


def define_view(
    spark: SparkSession, name: str, query: str, database: str | None = None
) -> None:
    """Atomically create or update a view of `query`: persistent if `database` is given, otherwise temporary."""
    if not database:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    else:
        # Avoid CREATE OR REPLACE, which would drop a persistent view before recreating it.
        existing_views_df = spark.sql(f"SHOW VIEWS IN {database} LIKE '{name}'").where(
            "NOT isTemporary"
        )
        ddl_command = "CREATE" if existing_views_df.isEmpty() else "ALTER"
        spark.sql(f"{ddl_command} VIEW {database}.{name} AS {query}")


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
