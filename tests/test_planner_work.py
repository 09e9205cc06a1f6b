"""Tests that the streaming planner and the apply run report keep sort, shuffle and write overhead low."""

from datetime import datetime
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables
from crosswalk.streaming import plan
from tests.support.clinic import ClinicBuilder
from tests.support.tables import values


def test_in_window_encounters_are_staged_once_per_workplace(
    spark, tmp_path, monkeypatch
):
    clinic, row_counts = ClinicBuilder(), []
    clinic.add_provider(20, labs=())
    timestamps = [
        *(datetime(2024, 4, day, 23, 59) for day in range(1, 31)),
        datetime(2024, 5, 1),
    ]
    for encounter_id, enc_ts in enumerate(timestamps, 100):
        clinic.add(
            "encounters",
            **{
                **clinic.rows["encounters"][0],
                "encounter_id": encounter_id,
                "enc_ts": enc_ts,
            },
        )

    def stage_spy(*args):
        staged_df = stage(*args)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(plan, "stage", stage_spy)
    queue_df = plan.stream_plan_queue(
        spark, clinic.write(tmp_path), output := str(tmp_path / "store")
    )
    assert values(queue_df, "provider_id", "action_type") == [(20, "Insert")]
    assert values(open_tables(spark, output).read(plan.EARLY_BOOKINGS), "enc_ts") == [
        (timestamps[-1],)
    ]
    assert max(row_counts) == 2
