"""Tests that tasks convert long texts to Python objects one batch slice at a time.

All texts are synthetic.
"""

import sys

import pyarrow as pa
from convolytics.profiling.chunking import content_defined_chunks
from tests.building import make_df, make_message


def test_transcripts_are_chunked_in_small_batches(spark, monkeypatch):
    df_class = type(spark.range(0))
    captured_funcs = []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: captured_funcs.append(args[1]) or map_in_arrow(*args),
    )
    content_defined_chunks(make_df(spark, [make_message(1)]), 10_000)

    texts = [f"{i:05d}" * 1_000 for i in range(2_000)]
    rows = [
        dict(fan_id="a", model_name="m", piece=0, text=t, text_chars=len(t))
        for t in texts
    ]
    (chunk_batches,) = captured_funcs
    output_batches = list(chunk_batches([pa.RecordBatch.from_pylist(rows)]))
    assert pa.Table.from_batches(output_batches)["chunk_text"].to_pylist() == texts
    assert max(batch.nbytes for batch in output_batches) < 2**20
