"""Tests that task count grows with input size while task size stays bounded."""

from crosswalk.session import SHUFFLE_PARTITIONS, TASK_BYTES, bounded_tasks
from crosswalk.streaming import encounters
from crosswalk.streaming.feeds import unseen
from tests.support.tables import (
    assert_same_rows,
    most_rows_in_a_task,
    run_reference_sql,
)


def test_backlog_is_deduplicated_across_many_small_tasks(spark, backlog, monkeypatch):
    task_sizes = []

    def capture_task_sizes(tables, table, df, *args):
        new_rows_df = unseen(tables, table, df, *args)
        task_sizes.extend(map(most_rows_in_a_task, (df, new_rows_df)))
        return new_rows_df

    monkeypatch.setattr(encounters, "unseen", capture_task_sizes)
    assert_same_rows(
        encounters.stream_encounter_ingest(spark, backlog),
        run_reference_sql(backlog, "stream_encounter_ingest"),
    )
    assert 500 <= max(task_sizes) < 1_500


def test_bounded_tasks_respects_stricter_session_limits_and_restores_config(
    spark, set_conf
):
    file_bytes_key, shuffle_bytes_key = TASK_BYTES
    set_conf({file_bytes_key: "64KB", shuffle_bytes_key: "1g", SHUFFLE_PARTITIONS: "2"})

    def get_conf_values():
        return [
            spark.conf.get(key)
            for key in (file_bytes_key, shuffle_bytes_key, SHUFFLE_PARTITIONS)
        ]

    with bounded_tasks(spark, spark.range(9, numPartitions=3)):
        assert get_conf_values() == ["64KB", str(TASK_BYTES[shuffle_bytes_key]), "3"]
    assert get_conf_values() == ["64KB", "1g", "2"]
