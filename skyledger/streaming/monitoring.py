"""Change feed monitoring: message volume per time window and reporting sessions per station.

Messages can arrive arbitrarily late, so all message IDs are retained for deduplication. They are
partitioned by issue week, which is the same for a redelivery, so a batch scans only its own weeks.
A batch reads state only from earlier batches, never from its own prior attempt, so retries are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skyledger.functions.dates import SECONDS_PER_DAY, Calendar, key_to_date
from skyledger.operators.reshape import latest_per_key
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, record
from skyledger.scratch import Workspace
from skyledger.streaming.upserts import LiveTable, start_foreach_batch_query

WINDOW_DURATION = "6 hours"
DELAY_THRESHOLD_DAYS = 3
SESSION_GAP_DAYS = 2
SESSION_GAP_MICROS = SESSION_GAP_DAYS * SECONDS_PER_DAY * 1_000_000
DAYS_PER_WEEK = 7

COUNT_COLUMNS = ["changes", "inserts", "updates", "deletes", "delayed"]
SESSION_KEYS = ["id", "session_start", "session_end"]


def _deduplicate(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, using partial aggregation to reduce them before the shuffle."""
    return rows.distinct()


def _sum_window_counts(increments: DataFrame) -> DataFrame:
    per_window = increments.distinct().groupBy("week", "window_start", "s_flag")
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return per_window.agg(*totals, F.max("batch").alias("batch"))


def _get_current_sessions(revisions: DataFrame) -> DataFrame:
    return latest_per_key(
        revisions, ["week", *SESSION_KEYS], ["batch", "stands"]
    ).filter("stands")


def _create_dedup_table(name: str) -> LiveTable:
    spec = TableSpec(
        "stage", name, record(change_id=LONG, batch=LONG, week=INT), ("week",)
    )
    return LiveTable(spec, _deduplicate)


COUNTED_MESSAGES = _create_dedup_table("counted_messages")
SESSION_MESSAGES = _create_dedup_table("session_messages")
FEED_WINDOWS = LiveTable(
    TableSpec(
        "mart",
        "feed_windows",
        record(
            window_start=TIMESTAMP,
            s_flag=STRING,
            **dict.fromkeys(COUNT_COLUMNS, LONG),
            batch=LONG,
            week=INT,
        ),
        ("week",),
    ),
    _sum_window_counts,
)
# Sessions are partitioned by end week, so any that can still be extended are in recent partitions.
STATION_SESSIONS = LiveTable(
    TableSpec(
        "mart",
        "station_sessions",
        record(
            id=STRING,
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            changes=LONG,
            dates=ArrayType(INT),
            stands=BOOLEAN,
            batch=LONG,
            week=INT,
        ),
        ("week",),
    ),
    _get_current_sessions,
)


def keep_feed_windows(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count changes by type, along with delayed inserts, per time window and source."""
    change_type = F.col("change_type")
    delay_days = _utc_day_bucket("issued_at") - F.unix_date(key_to_date("date"))
    is_delayed = (
        (change_type == "insert")
        & Calendar.of(warehouse.spark).holds("date")
        & (delay_days > DELAY_THRESHOLD_DAYS)
    )

    def update_window_counts(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace() as workspace:
            increments = (
                _register_new_messages(
                    warehouse, COUNTED_MESSAGES, batch_df, batch_id, workspace
                )
                .groupBy(F.window("issued_at", WINDOW_DURATION), "week", "s_flag")
                .agg(
                    F.count("*").alias("changes"),
                    F.count_if(change_type == "insert").alias("inserts"),
                    F.count_if(change_type == "update").alias("updates"),
                    F.count_if(change_type == "delete").alias("deletes"),
                    F.count_if(is_delayed).alias("delayed"),
                )
                .withColumn("window_start", F.col("window.start"))
            )
            FEED_WINDOWS.upsert(warehouse, increments, batch_id)

    messages = changes.select("change_id", "issued_at", "change_type", "date", "s_flag")
    return start_foreach_batch_query(
        warehouse,
        FEED_WINDOWS.spec.name,
        messages,
        update_window_counts,
        every,
        _deduplicate,
    )


def feed_windows(warehouse: Warehouse) -> DataFrame:
    """Return the current counts per time window and source."""
    return FEED_WINDOWS.read(warehouse).drop("week")


def keep_station_sessions(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each station's inserts using a 48-hour inactivity gap.

    A late insert can merge two sessions, which Spark's session windows cannot retract. Each batch
    therefore retracts stored sessions within 48 hours of its inserts and merges them with those
    inserts into new sessions.
    """

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace() as workspace:
            new_messages = _register_new_messages(
                warehouse, SESSION_MESSAGES, batch_df, batch_id, workspace
            )
            # Pre-aggregate by day, since same-day inserts are always within the session gap.
            daily_activity = new_messages.groupBy(
                "id", _utc_day_bucket("issued_at").alias("day")
            ).agg(
                F.min("issued_at").alias("session_start"),
                F.max("issued_at").alias("session_end"),
                F.count("*").alias("changes"),
                F.collect_set("date").alias("dates"),
            )
            adjacent_df = workspace.store(
                _find_adjacent_sessions(warehouse, daily_activity, batch_id)
            )
            merged_df = _sessionize(
                daily_activity.unionByName(adjacent_df, allowMissingColumns=True)
            )
            retractions = adjacent_df.withColumns(
                {"stands": F.lit(False), "dates": F.lit(None)}
            )
            STATION_SESSIONS.upsert(
                warehouse, merged_df.unionByName(retractions), batch_id
            )

    inserts = changes.filter((F.col("change_type") == "insert") & F.isnotnull("id"))
    messages = inserts.select("change_id", "issued_at", "id", "date")
    return start_foreach_batch_query(
        warehouse,
        STATION_SESSIONS.spec.name,
        messages,
        update_sessions,
        every,
        _deduplicate,
    )


def station_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions, with the number of distinct observation dates as `days`."""
    day_count = F.size("dates").cast("long").alias("days")
    return STATION_SESSIONS.read(warehouse).select(*SESSION_KEYS, "changes", day_count)


def _register_new_messages(
    warehouse: Warehouse,
    dedup_table: LiveTable,
    messages: DataFrame,
    batch_id: int,
    workspace: Workspace,
) -> DataFrame:
    """Record and return the messages not seen in earlier batches, adding their issue `week`."""
    with_week_df = messages.withColumn(
        "week", _utc_day_bucket("issued_at", DAYS_PER_WEEK)
    )
    seen_messages = (
        warehouse.table(dedup_table.spec)
        .read_around(with_week_df)
        .filter(F.col("batch") < batch_id)
    )
    new_messages = workspace.store(
        with_week_df.join(seen_messages, "change_id", "left_anti")
    )
    dedup_table.upsert(warehouse, new_messages, batch_id)
    return new_messages


def _find_adjacent_sessions(
    warehouse: Warehouse, daily_activity: DataFrame, batch_id: int
) -> DataFrame:
    """Return earlier batches' sessions within the session gap of their station's new activity."""
    first_week = F.floor((F.min("day") - SESSION_GAP_DAYS) / DAYS_PER_WEEK)
    is_recent = F.col("week") >= daily_activity.select(first_week).first()[0]
    revisions = warehouse.table(STATION_SESSIONS.spec).read()
    existing_sessions = STATION_SESSIONS.merge(
        revisions.filter(is_recent & (F.col("batch") < batch_id))
    )
    join_conditions = [
        F.col("id") == F.col("station"),
        _is_within_session_gap(F.col("first"), F.col("session_end")),
        _is_within_session_gap(F.col("session_start"), F.col("last")),
    ]
    new_intervals = daily_activity.select(*SESSION_KEYS).toDF(
        "station", "first", "last"
    )
    return existing_sessions.drop("batch").join(
        new_intervals, join_conditions, "left_semi"
    )


def _sessionize(intervals: DataFrame) -> DataFrame:
    """Merge activity intervals into sessions. A station's window has at most two rows per day."""
    station_window = Window.partitionBy("id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    return (
        intervals.withColumn(
            "opens",
            F.when(_is_within_session_gap(start, max_prev_end), None).otherwise(start),
        )
        .withColumn("session_start", F.max("opens").over(station_window))
        .groupBy("id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("changes").alias("changes"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("dates")))).alias(
                "dates"
            ),
        )
        .withColumns(
            {
                "stands": F.lit(True),
                "week": _utc_day_bucket("session_end", DAYS_PER_WEEK),
            }
        )
    )


def _is_within_session_gap(start: Column, end: Column) -> Column:
    return F.unix_micros(start) - F.unix_micros(end) <= SESSION_GAP_MICROS


def _utc_day_bucket(timestamp_col: str, bucket_days: int = 1) -> Column:
    """Return a timestamp's bucket index, in buckets of `bucket_days` UTC days since the epoch."""
    return F.floor(
        F.unix_seconds(timestamp_col) / (bucket_days * SECONDS_PER_DAY)
    ).cast("int")
