"""SCD Type 2 history of archived rows, with validity date ranges for point-in-time queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number, struct

from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.plans.load.staging import Layout, filter_loadable, build_staging_rows
from tallyhouse.sources.store import Store

HISTORY, DAILY_STATES = "history", "daily_states"


def merge_history(
    lines: DataFrame,
    layout: Layout,
    version_columns: Sequence[str],
    tracked_columns: Sequence[str],
    store: Store,
) -> DataFrame:
    """Merge dated lines into the stored history, and return it with ``version_no``, ``valid_from`` and ``valid_to``.

    A key's daily state is its latest row on that date, ordered by ``version_columns``. A new version starts when any
    of ``tracked_columns`` changes. ``valid_to`` is exclusive, and null for the current version. Daily states are also
    stored, so dates can arrive out of order or be replayed; only the affected keys are recomputed.
    """
    key = layout.key
    daily_key = [layout.key, "event_date"]
    incoming_df = filter_loadable(build_staging_rows(lines, layout)).select(
        *dict.fromkeys([*daily_key, *version_columns, *tracked_columns])
    )
    new_states, _ = checkpoint_as_table(
        latest_per_key(incoming_df, daily_key, version_columns)
    )
    if (existing_states := store.appended(DAILY_STATES)) is None:
        history = _build_versions(new_states, key, tracked_columns)
    else:
        affected_states = existing_states.join(new_states, key, "left_semi")
        rebuilt_versions = _build_versions(
            latest_per_key(
                affected_states.unionByName(new_states), daily_key, version_columns
            ),
            key,
            tracked_columns,
        )
        history = (
            store.latest(HISTORY)
            .join(new_states, key, "left_anti")
            .unionByName(rebuilt_versions)
        )
        new_states = new_states.subtract(affected_states)
    store.commit({HISTORY: history, DAILY_STATES: new_states})
    return store.latest(HISTORY)


def _build_versions(
    daily_states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions. Each key has at most one state per day, which bounds the window partition size."""
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = struct(*tracked_columns)
    return (
        daily_states.withColumnRenamed("event_date", "valid_from")
        .withColumn(
            "_unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(key_window)),
        )
        .filter("NOT _unchanged")
        .withColumns(
            {
                "version_no": row_number().over(key_window),
                "valid_to": lead("valid_from").over(key_window),
            }
        )
        .drop("_unchanged")
    )
