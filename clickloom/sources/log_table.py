"""Register a typed SQL table that queries page-view log files in place, and generate its DDL script.

The table is a view over the external text table ``<name>_lines``. Unlike a CSV table, it accepts any number of fields
per line, keeps blank lines, and parses numbers as strictly as :func:`~clickloom.sources.pagecounts.parse_pagecounts`.
"""

import re

from pyspark.sql import SparkSession

from clickloom.functions.text import INTEGER_PATTERN
from clickloom.sources.text_files import TextFiles
from clickloom.storage import folders

_DDL_TEMPLATE = """\
CREATE TABLE IF NOT EXISTS {name}_lines (line STRING) USING text OPTIONS ({options}) LOCATION {location};
CREATE OR REPLACE VIEW {name} AS
SELECT nullif(get(fields, 0), '') AS dt,
       nullif(get(fields, 1), '') AS project_code,
       nullif(get(fields, 2), '') AS page_name,
       CASE WHEN get(fields, 3) RLIKE {integer} THEN try_cast(get(fields, 3) AS BIGINT) END AS page_views,
       CASE WHEN get(fields, 4) RLIKE {integer} THEN try_cast(get(fields, 4) AS BIGINT) END AS bytes
FROM (SELECT explode(array(split(line, ' ', 6))) AS fields FROM {name}_lines);
REFRESH TABLE {name}_lines;
"""


def register_log_table(logs: TextFiles, name: str) -> str:
    """Register the five-column table ``name`` over log files, and return a DDL script that recreates it in any session.

    Replaces an existing log table of that name without modifying any files. Raises if another view or table uses it.
    """
    drop_log_table(logs.spark, name)
    file_system, hadoop_path = folders.resolve_path(logs.spark, logs.path)
    script = _DDL_TEMPLATE.format(
        name=name,
        options=", ".join(
            f"{option} {_quote_sql_literal(value)}"
            for option, value in logs.options.items()
        ),
        location=_quote_sql_literal(file_system.makeQualified(hadoop_path).toString()),
        integer=_quote_sql_literal(INTEGER_PATTERN),
    )
    run_script(logs.spark, script)
    return script


def drop_log_table(spark: SparkSession, name: str) -> None:
    """Drop the log view and its external table from the catalog if they exist. Data files are not deleted."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")
    existing_tables = filter(spark.catalog.tableExists, (name, f"{name}_lines"))
    table_types = {
        table: spark.catalog.getTable(table).tableType for table in existing_tables
    }
    if list(table_types.values()) not in ([], ["EXTERNAL"], ["VIEW", "EXTERNAL"]):
        raise ValueError(f"{name} already exists and is not an external table")
    for table, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")


def run_script(spark: SparkSession, script: str) -> None:
    """Run a DDL script from :func:`register_log_table`. The table includes files added since it was generated."""
    for statement in filter(None, script.split(";\n")):
        spark.sql(statement)


def _quote_sql_literal(text: str) -> str:
    """Quote text as a single-line SQL literal, escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'" + re.sub(r"[\\'$\n\r]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
    )
