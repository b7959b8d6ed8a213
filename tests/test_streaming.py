"""Streaming jobs over a tape split into files, with a restart in the middle."""

import os
import tempfile

import pandas as pd
import pytest

from prepaylens.plans.actual import actual_pool_table
from prepaylens.sources.tables import loan_months, tape_lines
from prepaylens.sources.tape import parse_tape_lines
from prepaylens.streaming.counts import stream_quarter_row_counts
from prepaylens.streaming.ingest import stream_tape_ingest
from prepaylens.streaming.loans import HISTORY, LoanHistory, pool_shares, stream_loan_pools


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in random row order (loans spread across files)."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"chunk{i}.parquet"))


def _rows(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.mark.parametrize("stream", [stream_loan_pools])
def test_pools_revised_across_batches_and_restart(spark, sf_small, stream):
    root = tempfile.mkdtemp(prefix="stream-pools-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    tape = loan_months(spark, sf_small)
    first, second = tape.randomSplit([0.6, 0.4], seed=9)
    _split(first, src, 3)
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    stream(spark, src, state, ckpt, files_per_batch=1)
    later = os.path.join(root, "later")
    os.makedirs(later)
    _split(second, later, 2)
    for f in os.listdir(later):
        if f.endswith(".parquet"):
            os.rename(os.path.join(later, f), os.path.join(src, "late_" + f))
    got = stream(spark, src, state, ckpt, files_per_batch=1)
    assert _rows(got) == _rows(actual_pool_table(spark, sf_small))


def test_share_of_one_loan_in_the_pools():
    rows = [(1, 10, "a", 5.0, 0), (2, 12, "b", 5.0, 1), (3, 11, "c", 5.5, 0), (4, 13, "d", 5.0, 1), (5, 14, "e", 5.0, 0), (6, None, "f", 5.0, 0)]
    # In order of months 10, 11, 12: the event of month 12 is the label of 11, that of 13 the label of 12.
    assert pool_shares(rows) == {(10, 5.0, 0): 1, (11, 5.5, 1): 1, (12, 5.0, 1): 1}
    assert pool_shares([]) == {}


def test_loans_of_a_group_share_one_state():
    class Value:
        stored, stores = None, 0

        def get(self):
            return self.stored

        def update(self, value):
            self.stored, self.stores = value, self.stores + 1

    def arrive(*rows):
        frame = pd.DataFrame([(0, *r) for r in rows], columns=["loan_group", *HISTORY.names])
        return sorted(row for found in loans.handleInputRows((0,), iter([frame]), None) for row in found.itertuples(index=False, name=None))

    loans = LoanHistory()
    loans.state = Value()
    a, b = ("A", 1, 10, "a", 5.0, 0), ("B", 1, 10, "a", 5.0, 0)
    assert arrive(a, b, a, ("A", 2, None, None, None, 0)) == [(10, 5.0, 2, 0)]
    assert loans.state.stores == 1
    # A prepays in month 11, which labels its month 10; B's row is known.
    assert arrive(b, ("A", 3, 11, "b", 5.0, 1)) == [(10, 5.0, -1, 0), (10, 5.0, 1, 1), (11, 5.0, 1, 0)]
    assert arrive(a, b) == []
    assert loans.state.stores == 2


def test_quarter_counts_after_restart(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-counts-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    tape = loan_months(spark, sf_small)
    _split(tape, src, 4)
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    stream_quarter_row_counts(spark, src, state, ckpt, files_per_batch=2)
    got = stream_quarter_row_counts(spark, src, state, ckpt, files_per_batch=2)
    rows = tape.collect()
    exp_rows, exp_loans = {}, {}
    for r in rows:
        exp_rows[r["quarter"]] = exp_rows.get(r["quarter"], 0) + 1
        exp_loans.setdefault(r["quarter"], set()).add(r["LOAN_ID"])
    result = got.collect()
    assert {r["quarter"]: r["n_rows"] for r in result} == exp_rows
    assert {r["quarter"]: r["n_loans"] for r in result} == {q: len(v) for q, v in exp_loans.items()}


def test_ingest_stream_exactly_once(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    lines = tape_lines(spark, sf_small)
    _split(lines, src, 3)
    tape_dir, ckpt = os.path.join(root, "tape"), os.path.join(root, "ckpt")
    stream_tape_ingest(spark, src, tape_dir, ckpt, files_per_batch=1)
    got = stream_tape_ingest(spark, src, tape_dir, ckpt, files_per_batch=1)
    assert _rows(got) == _rows(parse_tape_lines(lines))
