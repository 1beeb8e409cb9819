"""Synthetic event tables sized by the topic log, and the table definitions step."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BY_NAME, KINDS
from ..session import new_run_dir, read_table, table_path
from ..sinks.tables import EventTable, table_definition
from ..sources import synthetic

SEED = 42


def _count(spark: SparkSession, base: str, topic_names: list[str]) -> int:
    """Number of messages of the given topics: the generated tables match the log's size."""
    log = spark.read.parquet(table_path(base, "topic_messages")).select("topic")
    return log.where(F.col("topic").isin(topic_names)).count()


def generate_click_events_job(spark: SparkSession, base: str) -> DataFrame:
    n = _count(spark, base, [BY_NAME["click"].topic])
    return synthetic.generate_kind(spark, "click", n, SEED, read_table(spark, base, "schema_subjects"))


def generate_buy_events_job(spark: SparkSession, base: str) -> DataFrame:
    n = _count(spark, base, [BY_NAME["buy"].topic])
    return synthetic.generate_kind(spark, "buy", n, SEED, read_table(spark, base, "schema_subjects"))


def generate_event_mix_job(spark: SparkSession, base: str) -> DataFrame:
    n = _count(spark, base, [k.topic for k in KINDS])
    return synthetic.event_mix(spark.range(n), SEED, read_table(spark, base, "schema_subjects"))


def _h(field: str) -> str:
    return f"('0x' || substr(md5('{SEED}:' || id::VARCHAR || ':{field}'), 1, 15))::BIGINT"


def _uniform(field: str, lo: int, hi: int) -> str:
    return f"({lo} + {_h(field)} % {hi - lo + 1})"


_SPAN = synthetic.span_micros(synthetic.START, synthetic.END)
_OFF = f"({_h('timestamp')} % {_SPAN})"
_TIME_SQL = (f"strftime(make_timestamp(epoch_us(TIMESTAMP '{synthetic.START} 00:00:00') + {_OFF}), "
             f"'%Y-%m-%dT%H:%M:%S') || CASE WHEN {_OFF} % 1000000 = 0 THEN '' "
             f"ELSE '.' || lpad(({_OFF} % 1000000)::VARCHAR, 6, '0') END || 'Z'")
_CATEGORY_SQL = (f"CASE {_h('category_form')} % 4 WHEN 0 THEN 'S' WHEN 1 THEN '0' "
                 f"WHEN 2 THEN {_uniform('category_small', 1, 50)}::VARCHAR "
                 f"ELSE {_uniform('category_brand', 100000000, 999999999)}::VARCHAR END")


def _ids(topics: str) -> str:
    return f"(SELECT (row_number() OVER () - 1)::BIGINT AS id FROM topic_messages WHERE topic IN ({topics}))"


GENERATE_CLICK_EVENTS_SQL = f"""
SELECT id, 'click' AS event, {_uniform('sessionId', 0, 1000)}::VARCHAR AS "sessionId",
       {_TIME_SQL} AS "timestamp", {_CATEGORY_SQL} AS category,
       {_uniform('itemId', 100000, 999999)}::VARCHAR AS "itemId"
FROM {_ids("'click_events'")}
"""

GENERATE_BUY_EVENTS_SQL = f"""
SELECT id, 'buy' AS event, {_uniform('sessionId', 0, 1000)}::VARCHAR AS "sessionId",
       {_TIME_SQL} AS "timestamp", {_uniform('itemId', 100000, 999999)}::VARCHAR AS "itemId",
       {_uniform('price', 1, 2000)}::INTEGER AS price, {_uniform('quantity', 1, 30)}::INTEGER AS quantity
FROM {_ids("'buy_events'")}
"""

GENERATE_EVENT_MIX_SQL = f"""
SELECT id, CASE WHEN {_h('topic')} % 2 = 0 THEN 'buy_events' ELSE 'click_events' END AS topic,
       CASE WHEN {_h('topic')} % 2 = 0 THEN 'buy' ELSE 'click' END AS event,
       {_uniform('sessionId', 0, 1000)}::VARCHAR AS "sessionId", {_TIME_SQL} AS "timestamp",
       {_uniform('itemId', 100000, 999999)}::VARCHAR AS "itemId",
       CASE WHEN {_h('topic')} % 2 = 1 THEN {_CATEGORY_SQL} END AS category,
       CASE WHEN {_h('topic')} % 2 = 0 THEN {_uniform('price', 1, 2000)}::INTEGER END AS price,
       CASE WHEN {_h('topic')} % 2 = 0 THEN {_uniform('quantity', 1, 30)}::INTEGER END AS quantity
FROM {_ids("'buy_events', 'click_events'")}
"""


# ------------------------------------------------------------------ table definitions

def described(spark: SparkSession, name: str) -> list[tuple[int, str, str, int | None]]:
    """(ordinal, column, type, max length) of the event columns of a catalog table."""
    listed = [(r.col_name, r.data_type) for r in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    partitioned = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
    out = []
    for column, kind in listed:
        if column.startswith("#"):
            break
        if column not in partitioned and not column.startswith("src_"):
            width = re.fullmatch(r"varchar\((\d+)\)", kind)
            out.append((len(out) + 1, column, "STRING" if width else kind.upper(), int(width[1]) if width else None))
    return out


def ensure_event_tables(spark: SparkSession, root: str, database: str, existing: dict[str, str] | None = None) -> DataFrame:
    """Create the buy and click tables under ``root`` and in the catalog's ``database`` if missing, and list their
    columns as the catalog describes them.

    New tables start with the rows left at ``existing[kind]``, when given. A table that is there already but has
    other columns is an error: appending to it would fail or mix up values later.
    """
    rows = []
    for k in KINDS:
        table = EventTable(spark, f"{root}/{k.table}", k.name)
        if existing and k.name in existing:
            table.adopt(existing[k.name])
        else:
            table.ensure()
        found = described(spark, table.register(database))
        if found != table_definition(k.name):
            raise ValueError(f"table {database}.{k.table} has other columns: {found}")
        rows += [(k.table, *c) for c in found]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, "
                                       "data_type string, max_length int")


def ensure_event_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Both tables of an earlier run, ensured twice in a catalog database that lives as long as this job."""
    root = new_run_dir(spark, "tables")
    database = root.rsplit("/", 1)[-1].replace("-", "_")
    existing = {"buy": table_path(base, "stored_buy_rows"), "click": table_path(base, "stored_click_rows")}
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{root}/catalog'")
    try:
        ensure_event_tables(spark, root, database, existing)
        return ensure_event_tables(spark, root, database, existing)
    finally:
        # the tables' files lie outside the catalog's folder and stay
        spark.sql(f"DROP DATABASE `{database}` CASCADE")


ENSURE_EVENT_TABLES_SQL = """
SELECT CASE table_name WHEN 'stored_buy_rows' THEN 'buy_events' ELSE 'click_events' END AS table_name,
       CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT' ELSE data_type END AS data_type,
       CASE WHEN data_type = 'VARCHAR' THEN 255 END::INTEGER AS max_length
FROM information_schema.columns WHERE table_name IN ('stored_buy_rows', 'stored_click_rows')
"""
