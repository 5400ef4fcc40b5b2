"""The daily job of the event flow: a landing folder in, stored layers, checks and exported marts out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import events as ev
from ...operators import quality as dq
from ...operators.dedup import reduce_repeated
from ...operators.incremental import DAILY_METRICS, EVENT_DATE, RAW_EVENTS, SESSIONS, STAGED_EVENTS, EventTables, with_event_date
from ...operators.loads import replay_keyed_loads, stamp_deliveries
from ...schemas import EVENT_COLUMNS
from ...session import utc
from ...sinks.exports import export_table
from ...sources.events import read_event_files, typed_events
from ...tables import Warehouse
from . import event_checks

REPORT_SCHEMA = "stage string, name string, rows bigint"


def load_landed_events(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Load every ``events_*.jsonl`` file of ``landing``, store all layers under ``root``, check them and export both marts.

    Each layer is built from the stored one before it, and each table changes
    in one step, so a job that stops can simply run again. Later deliveries
    can then be applied to the same tables with ``EventTables``. The check
    summary is stored before a fatal finding fails the run, and nothing is
    exported then. Returns the report: stored rows of each layer, violations
    of each check and rows of each exported copy.
    """
    utc(spark)
    tables = EventTables(Warehouse(spark, f"{root}/warehouse"))
    tables.create()
    landed = typed_events(read_event_files(spark, landing).where(F.col("event_id").isNotNull()))
    stamped = stamp_deliveries(landed).select(*EVENT_COLUMNS)
    # Few events are delivered twice, so the others go from their file to the table without a shuffle.
    raw = reduce_repeated(stamped, ["event_id"], lambda rows: replay_keyed_loads(rows, ["event_id"], "source_file"))
    tables.wh.overwrite(*RAW_EVENTS, raw, "source_file")
    staged = with_event_date(ev.stage_events(tables.wh.read(*RAW_EVENTS), few_copies=True))
    tables.wh.overwrite(*STAGED_EVENTS, staged, EVENT_DATE)
    tables.rebuild_marts()
    report = [(stage, name, tables.wh.read(*table).count()) for stage, name, table in [("raw", "events", RAW_EVENTS), ("staging", "events", STAGED_EVENTS), ("mart", "daily_metrics", DAILY_METRICS), ("mart", "sessions", SESSIONS)]]

    checks = dq.run_gate(event_checks(tables.staged_events(), tables.sessions()), f"{root}/checks")
    report += [("check", r["check"], r["violations"]) for r in checks.collect()]
    for mart, rows, keys in [("daily_metrics", tables.daily_metrics(), ["date_utc"]), ("sessions", tables.sessions(), ["user_id", "session_number"])]:
        report += [("export", f"{mart}.{kind}", count) for kind, count in export_table(rows, f"{root}/exports/{mart}", keys)]
    return spark.createDataFrame(report, REPORT_SCHEMA)
