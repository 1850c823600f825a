"""Each streaming job receives its input in two runs separated by a failure, and must match its batch equivalent."""

import pyarrow.parquet as pq
import pytest
from ebbwatch.operators.evaluation import confusion_counts
from ebbwatch.sources.tables import create_local_table
from ebbwatch.streaming import encoding
from ebbwatch.streaming.tables import StreamedTable


@pytest.fixture
def arrivals(tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    return input_dir


def test_compaction_preserves_data_and_reduces_directories_read(spark, store):
    schema = "name string, amount int"
    table = StreamedTable(store, schema, ["name"], alive="amount > 0", fan_in=2)
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 0), (None, 2)],
        [("c", 3)],
        [("a", 4)],
        [("b", 0)],
    ]
    assert table.read().collect() == []
    for batch_id, changes in enumerate(batches):
        table.write(create_local_table(spark, changes, schema), batch_id)
    assert dict(table.read().collect()) == {"a": 4, "c": 3, None: 2}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_compacts_table_without_key_columns(spark, store):
    table = StreamedTable(store, "id bigint")
    for batch_id in [*range(16), 15, *range(16, 50)]:
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(50))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3 + 2
