"""The ingest application: both topic-to-table flows in one Spark application.

Reads the buy and click topics (from Kafka, or from a Parquet topic log) and
appends the kept events to the buy and click tables (Parquet, or a database over
JDBC). Each flow has its own checkpoint; the tables are created before any event
is read; when one flow stops with an error the other is stopped and the error is
raised.

    python -m eventide.streaming.app --servers broker:9092 --tables /shop/tables \\
        --checkpoints /shop/checkpoints
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ..operators.offsets import SeenOffsets
from ..plans.delivery import committed_positions
from ..schemas import BUY, CLICK
from ..sinks.console import ConsoleSink
from ..sinks.jdbc import JdbcEventSink
from ..sinks.tables import EventTable, quarantine_table
from ..sources import topics
from .flows import SOURCE_COLUMNS, kafka_starting_offsets, log_source
from .ingest import Targets, run_flows, start_flow


@dataclass
class IngestConfig:
    checkpoints: str
    servers: str | None = None          # Kafka bootstrap servers
    log: str | None = None              # or a Parquet topic log
    buy_topic: str = BUY.topic
    click_topic: str = CLICK.topic
    buy_group: str = BUY.group
    click_group: str = CLICK.group
    starting_offsets: str = "latest"
    commits: str | None = None          # Parquet table of the groups' commits, to start a new query from
    partitions: int = 0                 # partitions of each topic, so that those without a commit are read too
    encoding: str = "avro"              # avro or json
    tables: str | None = None           # Parquet tables root
    jdbc_url: str | None = None         # or database tables
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    buy_table: str = BUY.table
    click_table: str = CLICK.table
    strict: bool = False
    console_lines: int = 20
    available_now: bool = False
    max_offsets_per_trigger: int | None = None   # Kafka: cap on messages per micro-batch
    flush_rows: int = 1000              # Kafka: flush when so many messages wait,
    flush_ms: int = 200                 # or this long after the last flush


def _source(spark: SparkSession, cfg: IngestConfig, topic: str, group: str):
    positions = committed_positions(spark.read.parquet(cfg.commits), group, topic) if cfg.commits else None
    if cfg.servers:
        # the source holds a batch back until one of the two is reached
        extra = {"minOffsetsPerTrigger": str(cfg.flush_rows), "maxTriggerDelay": f"{cfg.flush_ms}ms"}
        if cfg.max_offsets_per_trigger:
            extra["maxOffsetsPerTrigger"] = str(cfg.max_offsets_per_trigger)
        start = cfg.starting_offsets if positions is None else kafka_starting_offsets(positions, topic, cfg.partitions)
        return topics.kafka_stream(spark, cfg.servers, [topic], group, start, SOURCE_COLUMNS, **extra)
    if cfg.log:
        return log_source(spark, cfg.log, topic, positions)
    raise ValueError("give Kafka servers or a topic log folder")


def _targets(spark: SparkSession, cfg: IngestConfig, kind: str, table: str) -> Targets:
    t = Targets(quarantine=quarantine_table(spark, f"{cfg.checkpoints}/quarantine/{kind}"),
                console=ConsoleSink(cfg.console_lines) if cfg.console_lines else None,
                strict=cfg.strict,
                # Kafka gives each offset once; a Parquet log can list a segment again
                seen=SeenOffsets(spark, f"{cfg.checkpoints}/seen/{kind}") if cfg.log else None)
    if cfg.jdbc_url:
        t.jdbc = JdbcEventSink(spark, cfg.jdbc_url, kind, table, cfg.user, cfg.password, cfg.driver)
    if cfg.tables:
        t.table = EventTable(spark, f"{cfg.tables}/{table}", kind)
    if t.jdbc is None and t.table is None:
        raise ValueError("give a Parquet tables folder or a JDBC URL")
    return t


def run(spark: SparkSession, cfg: IngestConfig) -> None:
    """Run both flows until stopped (or until caught up with ``available_now``)."""
    plans = [("buy", cfg.buy_topic, cfg.buy_group, cfg.buy_table),
             ("click", cfg.click_topic, cfg.click_group, cfg.click_table)]
    targets = {kind: _targets(spark, cfg, kind, table) for kind, _, _, table in plans}
    for t in targets.values():
        t.ensure()
    queries = []
    for kind, topic, group, _ in plans:
        queries.append(start_flow(_source(spark, cfg, topic, group), kind, targets[kind],
                                  f"{cfg.checkpoints}/{group}", f"ingest-{kind}", cfg.encoding,
                                  available_now=cfg.available_now, dedupe=not cfg.servers,
                                  # with Kafka the source decides when a batch is due
                                  interval="0 seconds" if cfg.servers else f"{cfg.flush_ms} milliseconds"))
    run_flows(spark, queries)


def parse_args(argv: list[str] | None = None) -> IngestConfig:
    """Command-line options of the ingest application."""
    p = argparse.ArgumentParser(description="Ingest the buy and click topics into their tables.")
    p.add_argument("--checkpoints", required=True, help="shared folder for checkpoints and quarantine")
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--log", help="Parquet topic log folder (instead of Kafka)")
    p.add_argument("--buy-topic", default=BUY.topic)
    p.add_argument("--click-topic", default=CLICK.topic)
    p.add_argument("--buy-group", default=BUY.group)
    p.add_argument("--click-group", default=CLICK.group)
    p.add_argument("--starting-offsets", default="latest", help="for a new query only")
    p.add_argument("--commits", help="Parquet table of consumer commits; a new query starts from them")
    p.add_argument("--partitions", type=int, default=0,
                   help="partitions of each topic; those without a commit start at their first message")
    p.add_argument("--encoding", choices=("avro", "json"), default="avro")
    p.add_argument("--tables", help="Parquet tables root")
    p.add_argument("--jdbc-url")
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--driver")
    p.add_argument("--buy-table", default=BUY.table)
    p.add_argument("--click-table", default=CLICK.table)
    p.add_argument("--strict", action="store_true", help="fail on the first bad message")
    p.add_argument("--console-lines", type=int, default=20, help="lines printed per batch and flow")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--max-offsets-per-trigger", type=int,
                   help="Kafka: most messages per micro-batch, which bounds the batch each flow persists")
    p.add_argument("--flush-rows", type=int, default=1000, help="Kafka: flush when so many messages wait")
    p.add_argument("--flush-ms", type=int, default=200, help="flush at least this often, in milliseconds")
    a = p.parse_args(argv)
    return IngestConfig(**{k: v for k, v in vars(a).items()})


def main(argv: list[str] | None = None) -> None:
    """Run the ingest application with the given command-line options."""
    cfg = parse_args(argv)
    spark = SparkSession.builder.appName("eventide-ingest").getOrCreate()
    run(spark, cfg)


if __name__ == "__main__":
    main()
