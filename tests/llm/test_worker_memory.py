"""What a worker holds at once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from pyspark.cloudpickle import dumps, loads
from pyspark.sql import functions as F

from tipoff.llm.similar_sets import _link_block
from tipoff.llm.token_files import _writer, encoder_of
from tipoff.llm.words import chunks, segment, shingle_sets
from tipoff.session import BATCH_BYTES, numbered_rows, ship_package, small_table


def _peak(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_of_shingle_sets():
    """Comparing a block takes little more memory than its shingle sets."""
    sets = [np.sort(np.random.default_rng(i).integers(0, 1 << 63, 500, dtype=np.uint64)) for i in range(2000)]
    sets += [sets[0][:-1], sets[1][:-1]]
    node = np.arange(len(sets))
    block = pa.table({"node": node, "component": node, "asks": node < 2, "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})
    found = []
    assert _peak(lambda: found.append(_link_block(80)(block))) < 0.5 * block.nbytes
    assert found[0].to_pydict() == {"a": [0, 1], "b": [2000, 2001]}


def test_texts_are_cut_into_small_parts():
    """A batch of many texts is worked on part by part."""
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i * j}" for j in range(200)) for i in range(2000)]})
    assert _peak(lambda: [shingle_sets(segment(x.column(0))) for x in chunks([texts])]) < 40_000_000


def test_long_texts_come_in_small_batches(spark):
    """A worker never gets much more than the limit at once, however long the rows are."""
    ship_package(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    found = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 5000
    assert max(r.size for r in found) < 1.1 * BATCH_BYTES


def test_small_tables_need_no_python_workers(spark, tmp_path):
    """Rows from the driver are part of the plan; nothing on the executors has to unpickle them."""
    table = small_table(spark, [("a", 1), (None, 2)], name=pa.string(), n=pa.int64())
    assert [tuple(r) for r in table.collect()] == [("a", 1), (None, 2)]
    assert small_table(spark, [], name=pa.string()).collect() == []
    spark.range(5).write.parquet(str(tmp_path / "rows"))
    for frame in (table, numbered_rows(spark.read.parquet(str(tmp_path / "rows")))):
        assert "ExistingRDD" not in frame._jdf.queryExecution().executedPlan().toString()


def test_tasks_of_a_worker_share_one_encoder():
    """Each task unpickles the function that writes its files, but none makes an encoder of its own."""
    tasks = [loads(dumps(_writer("{}", 10))) for _ in range(2)]
    assert all(task.__globals__["encoder_of"] is encoder_of for task in tasks)
