"""Test the helpers that limit per-task memory, the temporary workspace and the CLI."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hearthbook.llm.__main__ import main
from hearthbook.llm.arrays import Ragged
from hearthbook.llm.rows import deduplicate_columns
from hearthbook.llm.tasks import iter_chunks, map_groups
from hearthbook.llm.text import hash_words
from hearthbook.llm.token_store import read_token_store
from hearthbook.llm.workspace import workspace


@given(st.lists(st.binary(max_size=30)))
def test_chunks_preserve_rows_and_respect_size_limits(texts):
    batch = pa.record_batch({"data": pa.array(texts, pa.binary())})
    chunks = [
        chunk["data"].to_pylist()
        for chunk in iter_chunks([batch], max_bytes=20, max_rows=4)
    ]
    assert sum(chunks, []) == texts
    assert all(
        0 < len(chunk) <= 4 and len(b"".join(chunk[:-1])) <= 20 for chunk in chunks
    )


@given(
    st.lists(st.lists(st.sampled_from([b" ", b"\r", b"\0", b"a", b"a" * 7, b"b" * 90])))
)
def test_word_hashes_are_equal_iff_words_are_equal(fragments_per_text):
    texts = [b"".join(fragments) for fragments in fragments_per_text]
    hashes = hash_words(Ragged.from_arrow(pa.array([b"skipped", *texts])[1:]))
    words = [word for text in texts for word in text.split()]
    assert hashes.lengths.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_map_groups_passes_complete_groups_in_bounded_batches(spark, configure):
    def summarize_batch(batch):
        keys, sizes = np.unique(batch["key"].to_numpy(), return_counts=True)
        return keys, sizes, [len(batch)] * len(keys)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(500).select((col("id") % 50).alias("key"))
    schema = "key bigint, size bigint, held bigint"
    rows = map_groups(
        df, "key", summarize_batch, schema, weight=lit(1), limit=25
    ).collect()
    assert sorted(row[:2] for row in rows) == [(key, 10) for key in range(50)]
    assert max(row.held for row in rows) == 30


def test_deduplicate_columns_prefers_lowercase_name(spark):
    df = spark.range(1).selectExpr("0 AS Text", "1 AS a", "2 AS text", "3 AS a")
    assert deduplicate_columns(df).first().asDict() == {"a": 1, "text": 2}


def test_workspace_deletes_files_and_restores_config_on_exit(spark):
    batch_size = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    with workspace(spark) as save:
        files = [
            Path(uri.removeprefix("file:")) for uri in save(spark.range(9)).inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == batch_size


def test_cli_writes_token_store_and_manifest(spark, small_folder, tmp_path):
    main(["token_blocks", "--data", small_folder, "--output", str(tmp_path)])
    manifest_count = spark.read.parquet(f"{tmp_path}/token_blocks").count()
    assert read_token_store(spark, str(tmp_path)).count() == manifest_count > 0
