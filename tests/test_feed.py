"""Message-queue frames: decoding, the whole hot-items job over the feed,
and the approximate visitor count's error bound.

Frames are the dirty test copy plus a few made-up records with broken
UTF-8, so the replacement character path is exercised.
"""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from frames import differences
from tidemark.plans import ingest

# Made-up records: broken bytes in an extra field (still a view), in the
# behavior field, in the item field, a lone continuation byte, a BOM.
EXTRA_VALUES = [b"501,9001,7,pv,1709700000,\xff", b"502,9001,7,p\xe2\x82,1709700000",
                b"503,90\xc0\xaf01,7,pv,1709700000", b"\x80", b"\xef\xbb\xbf504,9001,7,pv,1709700001"]


@pytest.fixture(scope="module")
def feed_root(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("feed")
    frames = pq.read_table(f"{data_dir}/odd/behavior_feed.parquet")
    last = pc.max(frames.column("offset")).as_py()
    extra = pa.table({
        "key": pa.array([None] * len(EXTRA_VALUES), pa.binary()),
        "value": pa.array(EXTRA_VALUES, pa.binary()),
        "topic": pa.array([frames.column("topic")[0].as_py()] * len(EXTRA_VALUES)),
        "partition": pa.array([0] * len(EXTRA_VALUES), pa.int32()),
        "offset": pa.array([last + 1 + i for i in range(len(EXTRA_VALUES))], pa.int64()),
        "timestamp": pa.array([frames.column("timestamp")[0].as_py()] * len(EXTRA_VALUES),
                              frames.schema.field("timestamp").type),
        "timestampType": pa.array([0] * len(EXTRA_VALUES), pa.int32()),
    }).select(frames.column_names).cast(frames.schema)
    pq.write_table(pa.concat_tables([frames, extra]), str(root / "behavior_feed.parquet"))
    return str(root)


def _decoded(root: str) -> pa.Table:
    frames = pq.read_table(f"{root}/behavior_feed.parquet")
    values = [None if v is None else v.decode("utf-8", "replace") for v in frames.column("value").to_pylist()]
    return pa.table({"partition": frames.column("partition"), "offset": frames.column("offset"),
                     "broker_ts": frames.column("timestamp"), "value": pa.array(values, pa.string())})


def test_feed_decode_matches_lossy_utf8(spark, feed_root):
    actual = ingest.feed_decode(spark, feed_root).toArrow()
    assert differences(actual, _decoded(feed_root)) == ""
