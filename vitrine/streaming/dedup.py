"""Drop retried copies from the topic stream by output object key.

A record is a copy when an earlier record with the same object key arrived at most
``wait_seconds`` before it. Copies may follow each other, each within the wait of the last.
The topic is read once. Keyed state remembers when each key was last seen, and records are
published in the micro-batch that reads them.

Nothing is dropped for being late: a record whose key isn't remembered is new, however far
its partition lags behind the others. The watermark on arrival times only decides when a key
may be forgotten, so it bounds the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators.decode import accepted, decode_messages
from vitrine.operators.enrichment import object_key

# Copies are still told in a partition that runs so far behind the newest arrivals.
PARTITION_LAG = "1 hour"
# Keys share state rows by hash, as Python takes a group at a time.
STATE_ROWS = 512

DEDUP_SCHEMA = "topic string, partition int, offset bigint, object_key string, event_id string"
_SEEN_SCHEMA = "object_keys array<string>, first array<bigint>, last array<bigint>"


def deduplicated(records: DataFrame, wait_seconds: int = 600, partition_lag: str = PARTITION_LAG,
                 state_rows: int = STATE_ROWS) -> DataFrame:
    """First record of every retry chain: ``topic, partition, offset, object_key, event_id``.

    Within a micro-batch the earliest arrival is the first; a record that a later batch
    brings is a copy if it arrived within ``wait_seconds`` of a chain on either side.
    ``state_rows`` can't change once a checkpoint exists.
    """
    wait = wait_seconds * 1_000_000
    columns = ["topic", "partition", "offset", "object_key", "event_id"]

    def first_copies(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chains: dict[str, list[list[int]]] = {}  # first and last arrival of each chain of a key
        for key, first, last in zip(*(state.get if state.exists else [[]] * 3)):
            chains.setdefault(key, []).append([first, last])
        rows = pd.concat(parts).sort_values(["arrived", "partition", "offset"], kind="stable")
        new = []
        for key, arrived in zip(rows["object_key"], rows["arrived"].tolist()):
            own = chains.setdefault(key, [])
            chain = next((c for c in own if c[0] - wait <= arrived <= c[1] + wait), None)
            new.append(chain is None)
            if chain:
                chain[:] = min(chain[0], arrived), max(chain[1], arrived)
            else:
                own.append([arrived, arrived])
        forgotten = state.getCurrentWatermarkMs() * 1_000 - wait
        kept = [(key, *chain) for key, own in chains.items() for chain in own if chain[1] >= forgotten]
        state.update(tuple(map(list, zip(*kept))) if kept else ([], [], []))
        yield rows.loc[new, columns]

    events = _events(records).withWatermark("arrival_ts", partition_lag).select(
        *columns, "arrival_ts", F.coalesce(F.unix_micros("arrival_ts"), F.lit(0)).alias("arrived"),
        F.pmod(F.xxhash64("object_key"), F.lit(state_rows)).alias("state_row"))
    # Without a timeout on event time, Spark passes late rows on.
    return events.groupBy("state_row").applyInPandasWithState(
        first_copies, DEDUP_SCHEMA, _SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _events(records: DataFrame) -> DataFrame:
    return accepted(decode_messages(records)).withColumn(
        "object_key", object_key(F.col("event_ts"), F.col("event_id"), F.col("partition"),
                                 F.col("offset")))


def dedup_sql(decoded_ctes: str, wait_seconds: int = 600) -> str:
    """Cross-check SQL (DuckDB dialect): records whose previous same-key record arrived over
    ``wait_seconds`` earlier, or that have none."""
    return "WITH " + decoded_ctes + f""", keyed AS (
  SELECT topic, "partition", "offset", event_id, arrival_ts,
         strftime(event_ts, 'year=%Y/month=%m/day=%d/hour=%H/') ||
         coalesce(CASE WHEN event_id <> '' THEN event_id END, "partition" || '-' || "offset") || '.json'
         AS object_key
  FROM decoded
), chained AS (
  SELECT *, lag(arrival_ts) OVER (PARTITION BY object_key ORDER BY arrival_ts, "partition", "offset") AS prev
  FROM keyed
)
SELECT topic, "partition", "offset", object_key, event_id FROM chained
WHERE prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > {wait_seconds * 1_000_000}"""
