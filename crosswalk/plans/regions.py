"""Plan multiple regional databases in a single run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from crosswalk.families import FAMILIES, MAPPING_COLUMNS, MAPPING_KEY
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all, update_from
from crosswalk.operators.ordered import OrderedGroups, sample_split_points, row_number
from crosswalk.plans.actions import build_required_actions
from crosswalk.plans.enqueue import to_entry_values, build_new_entry_values
from crosswalk.plans.scope import Scope
from crosswalk.records.queue import (
    QUEUE,
    build_queue_change,
    read_pending,
    to_queue_rows,
)
from crosswalk.session import map_concurrently
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import INT, SCHEMAS
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_output
from crosswalk.sources.tables import open_tables

REGIONAL_ACTIONS = "regional_actions"

# Queue shared by all regions, with an extra region id column.
CENTRAL_QUEUE = "central_queue"
REGION_FIELD = StructField("region_id", INT)


def plan_regions(
    spark: SparkSession,
    regions: Mapping[int, str],
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the required actions for every region's automated interfaces to one table and return it.

    ``regions`` maps each region id to the location of its tables. Ids are not unique across regions, so each region
    is a separate branch of a single Spark job: branches run in parallel and rows are never joined across regions.
    """
    if not regions:
        raise ValueError("No region was given")

    def build_region_actions(region_id: int) -> DataFrame:
        scope = Scope.automated(open_tables(spark, regions[region_id]), settings)
        return build_required_actions(scope).select(
            lit(region_id).alias("region_id"), "*"
        )

    store = open_output(spark, output)
    store.commit(
        Change.overwrite(
            REGIONAL_ACTIONS,
            union_all(map_concurrently(spark, build_region_actions, list(regions))),
        )
    )
    return store.tables.read(REGIONAL_ACTIONS)


def queue_regions(
    spark: SparkSession,
    queue: str,
    regions: Mapping[int, str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan the regions, upsert their actions into the central queue in the ``queue`` store, and return the queue.

    As with a single region, each action updates the pending row for its mapping, or inserts one if none exists.
    """
    merge_key = [*MAPPING_KEY, REGION_FIELD.name]
    actions = to_entry_values(
        plan_regions(spark, regions, queue, settings), REGION_FIELD.name
    )
    store = open_output(spark, queue)
    if CENTRAL_QUEUE not in store.tables.entries:
        empty_queue = create_parameter_table(
            spark, [], StructType([*SCHEMAS[QUEUE], REGION_FIELD])
        )
        store.commit(Change.overwrite(CENTRAL_QUEUE, empty_queue).with_highest_id(0))
    pending_rows = read_pending(store.tables, table=CENTRAL_QUEUE)
    max_id = store.tables.highest_id(CENTRAL_QUEUE)

    new_actions = stage(
        actions.join(pending_rows, merge_key, "left_anti").withColumn(
            "taken", lit(max_id)
        )
    )
    ordered_groups = OrderedGroups(
        sample_split_points(new_actions),
        ["taken"],
        [REGION_FIELD.name, *MAPPING_COLUMNS],
    )
    numbered_actions = ordered_groups.scan(
        new_actions, cheap_to_reread=True, number=row_number()
    )
    inserts = to_queue_rows(
        numbered_actions,
        build_new_entry_values(col("taken") + col("number"), settings),
        REGION_FIELD,
    )
    updates = to_queue_rows(
        update_from(pending_rows, actions, merge_key), None, REGION_FIELD
    )
    store.commit(
        build_queue_change(
            updates.union(inserts), FAMILIES, CENTRAL_QUEUE
        ).with_highest_id(max_id + new_actions.count())
    )
    return store.tables.read(CENTRAL_QUEUE)
