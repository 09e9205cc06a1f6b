"""Create the work queue and load existing entries, enforcing its constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.literals import create_parameter_table
from crosswalk.records.queue import QUEUE, QUEUE_CONSTRAINTS, build_queue_change
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.sources.store import open_output, open_store, pin_source
from crosswalk.sources.tables import open_tables

log = logging.getLogger(__name__)

REJECTED_TABLE = "mapping_queue_refused"


def create_mapping_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create the queue in ``output``, load the source entries with their original IDs, and return the queue.

    Rows that violate a not-null or length constraint are written to ``mapping_queue_refused`` with their violations;
    values are never truncated. IDs already in the queue are skipped, so the load is idempotent.
    """
    source_tables = open_tables(spark, source)
    source_pin = pin_source(source_tables, QUEUE)
    incoming = source_tables.read(QUEUE)
    is_invalid = QUEUE_CONSTRAINTS.are_broken()
    accepted = incoming.filter(~is_invalid)
    rejected = incoming.filter(is_invalid).withColumn(
        "violations", QUEUE_CONSTRAINTS.violations()
    )
    rejected = rejected.observe(
        metrics := Observation(),
        F.count("*").alias("rows"),
        *QUEUE_CONSTRAINTS.counts(),
    )

    store = open_output(spark, output)
    if store.is_new:
        store = open_store(spark, source, store.location)
        store.commit(
            Change.overwrite(QUEUE, create_parameter_table(spark, [], SCHEMAS[QUEUE]))
        )
    else:
        accepted = accepted.join(store.tables.read(QUEUE), "queue_id", "left_anti")
    queue_change = build_queue_change(accepted).with_highest_id(
        max(tables.highest_id(QUEUE) for tables in (source_tables, store.tables))
    )
    store.commit(
        queue_change, Change.overwrite(REJECTED_TABLE, rejected), marks=source_pin
    )

    if counts := {name: count for name, count in metrics.get.items() if count}:
        row_count = counts.pop("rows")
        log.warning(
            "%d queue rows were refused for %s; see %s in %s",
            row_count,
            counts,
            REJECTED_TABLE,
            store.location,
        )
    return store.tables.read(QUEUE)
