from __future__ import annotations

import pyarrow.parquet as pq

from ratinglab.sources.versions import save_tables
from tests.support import rows


def test_published_tables_are_compressed_with_zstd(spark, tmp_path):
    version = save_tables({"numbers": spark.range(3, numPartitions=1)}, str(tmp_path))
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    assert rows(version.read("numbers")) == [(0,), (1,), (2,)]
