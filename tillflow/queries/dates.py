"""Reference dates and timestamps for the queries, all in UTC. The jobs take them as arguments."""

from datetime import UTC, date, datetime

# Logical time of the daily run.
RUN_CLOCK = datetime(2024, 6, 30, 12, tzinfo=UTC)
RUN_DATE = RUN_CLOCK.date()
# Time of the first points award run within the ingest stream.
FIRST_STREAM_AWARD = datetime(2024, 5, 1, 12, tzinfo=UTC)

# When the database tables were exported, and when the change log ends.
EXPORTED_AT = datetime(2024, 7, 2, tzinfo=UTC)
LOG_END = datetime(2024, 7, 10, tzinfo=UTC)

# Changes arriving at or after these timestamps are merged into existing replicas.
LAST_BATCH_START = datetime(2024, 6, 24, tzinfo=UTC)
SCHEMA_BASELINE = datetime(2024, 5, 15, tzinfo=UTC)

# When new topics are added to the topic map.
TOPIC_SWITCH = datetime(2024, 6, 1, tzinfo=UTC)

RESTORE_POINT = datetime(2024, 6, 1, tzinfo=UTC)
COMPACTION_HORIZON = datetime(2024, 6, 1, tzinfo=UTC)

# Models are trained on data before these cutoffs and applied to the rest.
TRAINING_END = datetime(2024, 6, 1, tzinfo=UTC)
FORECAST_START = date(2024, 5, 1)
