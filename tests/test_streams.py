"""Streams fed file by file, restarted from their checkpoint, end equal to the batch result."""

import datetime as dt
import os

import pyarrow.parquet as pq
from builders import T, d, line_item, line_items_frame
from frames import assert_same_rows, duck_connection, duck_rows

from spendlens.operators.costs import daily_costs
from spendlens.plans.reference_sql import INCREMENTAL_HISTORY_SQL
from spendlens.schemas import HISTORY, HISTORY_SLICES
from spendlens.sources.store import HistoryStore
from spendlens.sources.tables import read_table
from spendlens.streaming.daily_costs import add_charges, read_fact_table, start_daily_cost_stream, stream_daily_costs
from spendlens.streaming.history import incremental_history, merge_slices, start_history_stream


def _split(src: str, order, folder: str, parts: int, repeat_tail: int = 0) -> list[str]:
    """Write a table as ``parts`` files in the given order; the last file repeats some earlier rows."""
    table = pq.read_table(src)
    table = table.sort_by(order)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i == parts - 1 and repeat_tail:
            chunk = chunk.__class__.from_batches(
                chunk.to_batches() + table.slice(0, repeat_tail).to_batches()
            )
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _deliver(spark, files, source, warehouse):
    """Start the stream once for each delivery, as after a restart."""
    for file in files:
        os.rename(file, os.path.join(source, os.path.basename(file)))
        start_daily_cost_stream(spark, source, warehouse, files_per_trigger=1).awaitTermination()


def test_daily_cost_stream_survives_a_restart_and_counts_each_charge_once(spark, sf001, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    # Newest charges first, so the others arrive months behind; the last file repeats the first ones.
    files = _split(os.path.join(sf001, "line_items.parquet"), [("loaded_at", "descending")], str(staging), 3, repeat_tail=500)
    warehouse = str(tmp_path / "warehouse")
    _deliver(spark, files, str(source), warehouse)
    expected = daily_costs(read_table(spark, sf001, "line_items"))
    got = read_fact_table(spark, warehouse)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect(), "stream")


def test_repeated_batch_changes_nothing(spark, tmp_path):
    charges, facts = str(tmp_path / "charges"), str(tmp_path / "daily_costs")
    batch = line_items_frame(spark, [line_item(1, T, "000000000001", "A", 2), line_item(2, T, "000000000001", "A", 3)])
    for _ in range(2):
        add_charges(spark, batch, charges, facts)
    assert [tuple(row) for row in read_fact_table(spark, str(tmp_path)).collect()] == [(T, "000000000001", "A", 5)]
    assert spark.read.parquet(charges).count() == 2


def test_streams_read_tables_that_are_folders(spark, sf0001, tmp_path):
    for table in ("line_items", "history_slices", "cost_history"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = str(tmp_path)
    for stream in (stream_daily_costs, incremental_history):
        one, many = stream(spark, sf0001), stream(spark, folder)
        assert one.count() > 0
        assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_later_batch_with_a_smaller_run_loses_a_tie(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    moment = dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc)
    key = f"{T}#A"
    store.seed(spark.createDataFrame([("000000000001", key, T, "A", d(1), moment, None)], HISTORY))
    for run_id, cost in ((7, 70), (5, 50)):
        merge_slices(store, spark.createDataFrame([(run_id, T, "000000000001", "A", d(cost), moment)], HISTORY_SLICES))
        assert [row.cost for row in store.read().collect()] == [70]


def test_history_stream_equals_the_batch_merge(spark, sf001, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    files = _split(os.path.join(sf001, "history_slices.parquet"), "ingested_at", str(staging), 3, repeat_tail=50)
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.seed(read_table(spark, sf001, "cost_history"))
    checkpoint = str(tmp_path / "ckpt")
    os.rename(files[0], source / "part-0.parquet")
    start_history_stream(spark, str(source), store, checkpoint, files_per_trigger=1).awaitTermination()
    for f in files[1:]:
        os.rename(f, source / os.path.basename(f))
    start_history_stream(spark, str(source), store, checkpoint, files_per_trigger=1).awaitTermination()
    columns, rows = duck_rows(duck_connection(sf001), INCREMENTAL_HISTORY_SQL)
    got = store.read()
    assert_same_rows(got.columns, got.collect(), columns, rows, "history stream")
