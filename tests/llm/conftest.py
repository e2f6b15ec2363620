import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chargeloom.llm.linking import TEXTS_PER_BLOCK_SETTING
from chargeloom.llm.tokens import DEFAULT_TOKENIZER, Encoder
from chargeloom.session import get_checkpoint_dir
from tests.support import settings

# Use low limits so a few dozen duplicates create an oversized bucket, and disable auto-broadcast.
STRESS_SETTINGS = {
    TEXTS_PER_BLOCK_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def crowding(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def stored_sizes(spark, monkeypatch):
    """Record the size in bytes of each checkpoint written during the test."""
    get_checkpoint_dir(spark)
    root_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    sizes, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_size(df):
        checkpointed_df = original_checkpoint(df)
        latest_dir = max(
            root_dir.glob("rdd-*"), key=lambda p: int(p.name.removeprefix("rdd-"))
        )
        sizes.append(sum(part.stat().st_size for part in latest_dir.glob("part-*")))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_size)
    return sizes


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_docs(sample):
    return [(doc["doc_id"], doc["text"]) for doc in sample("documents")]
