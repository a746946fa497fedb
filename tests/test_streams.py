"""Streaming jobs equal their batch twins across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.movements import apply_commands
from shelfwise.operators.reports import daily_movement_summary
from shelfwise.sources.snapshots import commit
from shelfwise.streaming import jobs as J


def _read(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def _split(root, name, key, parts):
    """Copy a table into ``parts`` files ordered by ``key``; returns (folder, files)."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by(key)
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # The file source takes files in modification-time order (milliseconds):
        # distinct times keep the arrival order equal to the seq order.
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        files.append(path)
    return folder, files


def _staged(files, upto):
    """A folder holding the first ``upto`` files (later ones are added on restart)."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for path in files[:upto]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder


def _add(folder, files, upto):
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        if files.index(path) < upto and not os.path.exists(target):
            os.link(path, target)


def _stream(spark, folder, name):
    return J.stream_files(spark, folder, name, max_files_per_trigger=1)


@pytest.mark.parametrize("compact_every", [2, 16])
def test_stock_stream_equals_batch_across_batches_and_restart(spark, tiny, compact_every):
    _, files = _split(tiny, "commands", "seq", 5)
    src = _staged(files, 2)
    work = tempfile.mkdtemp(prefix="stream-stock-")
    tables = [_read(spark, tiny, n) for n in ("inventory", "cells", "products", "operations")]
    J.run_stock_stream(spark, _stream(spark, src, "commands"), *tables, f"{work}/out",
                       f"{work}/ck", compact_every)
    _add(src, files, 5)  # the job stops and restarts with the rest of the feed
    got = J.run_stock_stream(spark, _stream(spark, src, "commands"), *tables, f"{work}/out",
                             f"{work}/ck", compact_every)
    assert len(J._committed_batches(spark, f"{work}/out")) >= 4
    want = apply_commands(_read(spark, tiny, "commands"), tables[0], tables[1], tables[2]).balances
    key = lambda r: (r.cell_id, r.product_id, r.quantity, r.placed_at)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_cell_fill_stream_equals_batch_sum(spark, tiny):
    _, files = _split(tiny, "operations", "id", 3)
    src = _staged(files, 1)
    work = tempfile.mkdtemp(prefix="stream-fill-")
    cells = _read(spark, tiny, "cells")
    J.run_cell_fill_stream(spark, _stream(spark, src, "operations"), cells, f"{work}/out",
                           f"{work}/ck")
    _add(src, files, 3)
    got = {r.cell_id: (r.fill, r.status) for r in J.run_cell_fill_stream(
        spark, _stream(spark, src, "operations"), cells, f"{work}/out", f"{work}/ck").collect()}
    changes = J.signed_changes(_read(spark, tiny, "operations")).groupBy("cell_id").agg(
        F.sum("delta").alias("d"))
    want = {}
    for r in cells.join(changes, cells["id"] == changes["cell_id"], "left").collect():
        fill = r.current_fill + (r.d or 0)
        status = "empty" if fill == 0 else ("partial" if fill < r.capacity else "full")
        want[r.id] = (fill, status)
    assert got == want


def test_movement_summary_stream_equals_batch(spark, tiny):
    _, files = _split(tiny, "operations", "id", 3)
    src = _staged(files, 2)
    work = tempfile.mkdtemp(prefix="stream-sum-")
    J.run_movement_summary_stream(spark, _stream(spark, src, "operations"), f"{work}/out",
                                  f"{work}/ck")
    _add(src, files, 3)
    got = J.run_movement_summary_stream(spark, _stream(spark, src, "operations"), f"{work}/out",
                                        f"{work}/ck")
    want = daily_movement_summary(_read(spark, tiny, "operations"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_repeated_seq_in_a_later_batch_is_ignored(spark, tiny):
    import shutil
    _, files = _split(tiny, "commands", "seq", 3)
    # A later file re-delivers the first file's rows: every repeat must be ignored.
    folder = tempfile.mkdtemp(prefix="stream-redelivery-")
    repeat = os.path.join(folder, "part-999.parquet")
    shutil.copyfile(files[0], repeat)
    os.utime(repeat, (1_800_000_000, 1_800_000_000))
    src = _staged(files, 3)
    os.link(repeat, os.path.join(src, "part-999.parquet"))
    work = tempfile.mkdtemp(prefix="stream-stock-")
    tables = [_read(spark, tiny, n) for n in ("inventory", "cells", "products", "operations")]
    got = J.run_stock_stream(spark, _stream(spark, src, "commands"), *tables, f"{work}/out",
                             f"{work}/ck", 2)
    want = apply_commands(_read(spark, tiny, "commands"), tables[0], tables[1], tables[2]).balances
    key = lambda r: (r.cell_id, r.product_id, r.quantity, r.placed_at)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_results_of_many_batches_are_one_scan(spark, scratch_dir):
    for batch in range(12):
        commit(spark, J._batch_folder(scratch_dir, batch), {"totals": spark.range(batch, batch + 1)})
    plan = J._read_batches(spark, scratch_dir, "totals")
    assert sorted(r.id for r in plan.collect()) == list(range(12))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in text and text.count("FileScan") == 1
    assert J._read_batches(spark, scratch_dir, "commands") is None
