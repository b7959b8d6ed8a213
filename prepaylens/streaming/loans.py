"""Actual month x coupon CPR pools maintained from one state for each group of loans.

A loan's later rows change its earlier labels and which of its rows count, so
pools must be revised as rows land.  A state holds the distinct rows, one per
reporting month, of the loans in one hash group.  When rows of a loan arrive, its
share of the pools is worked out without and with them, and the differences of a
group are summed and passed on.  A batch reads the states of its own loans' groups,
never the whole history.  Loans share states because Spark spends far more time on
fetching and storing a state than Python does on the rows of a loan.

Spark keeps the state in RocksDB on the executors and its changes in the
checkpoint folder.  The pool table is the sum of all differences.  It is stored
under the batch id, so a replayed batch gives the same table again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from prepaylens.functions import coupon_bucket
from prepaylens.operators.cleaning import is_fixed_rate, parse_rows
from prepaylens.operators.labels import prepay_event
from prepaylens.sources.tables import TAPE_SCHEMA
from prepaylens.streaming.common import file_stream, read_if_exists, run_available
from prepaylens.streaming.pools import LABEL_COLUMNS, pool_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

#: Number of states.  Fixed, so that a restarted stream finds each loan's rows again.
LOAN_GROUPS = 4096

#: A loan's row in a state.  ``row_id`` tells copies of a row; ``event`` is 1 if the row reports its own month's prepayment.
HISTORY = pa.schema(
    {"loan_id": pa.string(), "row_id": pa.int64(), "month_idx": pa.int32(), "act_period": pa.string(), "coupon_bucket": pa.float64(), "event": pa.int32()}
)
CHANGE = "month_idx int, coupon_bucket double, n bigint, s bigint"


def pool_shares(rows: Iterable[tuple]) -> Counter:
    """(month, coupon, is event) counts of one loan's (row_id, month_idx, act_period, coupon, event) rows.

    The loan's rows up to its first event count, each with the next row's event.
    """
    rows = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] is None, r[2] or ""))
    shares, events = Counter(), 0
    for row, later in zip(rows, [*rows[1:], None]):
        events += row[4]
        if events > 1:
            break
        if row[1] is not None and row[3] is not None:
            shares[row[1], row[3], later[4] if later else 0] += 1
    return shares


def rows_by_loan(batches: Iterable[pa.RecordBatch]) -> dict[str, dict[int, tuple]]:
    """The distinct rows of each loan by their ``row_id``."""
    loans: dict[str, dict[int, tuple]] = {}
    for batch in batches:
        for loan, *row in zip(*(column.to_pylist() for column in batch.columns)):
            loans.setdefault(loan, {})[row[0]] = tuple(row)
    return loans


def history_bytes(loans: dict[str, dict[int, tuple]]) -> bytes:
    """What ``rows_by_loan`` gave, as a compressed Arrow stream."""
    columns = zip(*((loan, *row) for loan, rows in loans.items() for row in rows.values()))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, HISTORY, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, HISTORY)], schema=HISTORY))
    return sink.getvalue().to_pybytes()


class LoanHistory(StatefulProcessor):
    """Keeps the rows of a group of loans and passes on how new ones change the pools."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rows", "history binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.state.get()
        loans = rows_by_loan(pa.ipc.open_stream(bytes(stored[0]))) if stored else {}
        arrived = rows_by_loan(pa.RecordBatch.from_pandas(frame, HISTORY, preserve_index=False) for frame in rows)
        change, grown = Counter(), False
        for loan, fresh in arrived.items():
            old = loans.get(loan, {})
            new = old | fresh
            if len(new) > len(old):
                change.update(pool_shares(new.values()))
                change.subtract(pool_shares(old.values()))
                loans[loan], grown = new, True
        if grown:
            self.state.update((history_bytes(loans),))
        changed = [(month, coupon, n, n * event) for (month, coupon, event), n in change.items() if n]
        if changed:
            yield pd.DataFrame(changed, columns=["month_idx", "coupon_bucket", "n", "s"])

    def close(self) -> None:
        pass


def stream_loan_pools(
    spark: SparkSession, tape_path: str, state_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process the tape files available now and return the maintained pools.

    Run it again with the same folders to go on where it stopped.
    """
    rows = file_stream(spark, tape_path, TAPE_SCHEMA, files_per_batch).where(is_fixed_rate() & F.col("LOAN_ID").isNotNull())
    rows = parse_rows(rows.select(*LABEL_COLUMNS, F.xxhash64(*LABEL_COLUMNS).alias("row_id")))
    rows = rows.withColumns({"coupon_bucket": coupon_bucket("orig_rate"), "event": prepay_event()}).select(
        F.pmod(F.xxhash64("loan_id"), F.lit(LOAN_GROUPS)).alias("loan_group"), *HISTORY.names
    )
    changes = rows.groupBy("loan_group").transformWithStateInPandas(LoanHistory(), CHANGE, "Update", "None")

    def update(batch: DataFrame, batch_id: int) -> None:
        snapshots = read_if_exists(batch.sparkSession, state_dir)
        if snapshots is not None:
            snapshots = snapshots.where(F.col("batch_id") < batch_id)
            last_id = snapshots.agg(F.max("batch_id")).first()[0]
            batch = batch.unionByName(snapshots.where(F.col("batch_id") == last_id).drop("batch_id"))
        pools = batch.groupBy("month_idx", "coupon_bucket").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        pools.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # a query takes its settings when it starts
    try:
        query = changes.writeStream.foreachBatch(update).outputMode("update").option("checkpointLocation", checkpoint)
        query = query.trigger(availableNow=True).start()
    finally:
        spark.conf.set(PROVIDER, before)
    run_available(query)
    snapshots = read_if_exists(spark, state_dir)
    if snapshots is None:
        return pool_table(spark.createDataFrame([], CHANGE))
    last_id = snapshots.agg(F.max("batch_id")).first()[0]
    return pool_table(snapshots.where(F.col("batch_id") == last_id))
