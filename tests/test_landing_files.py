"""Reading landing files: gzipped and plain JSON lines, exact line numbers across splits."""

from __future__ import annotations

import gzip
import os

from reviewhouse.plans.model import Warehouse
from reviewhouse.sources.feeds import read_landing_files


def _write(folder, feed, date, name, lines, compress):
    path = os.path.join(folder, feed, f"load_date={date}")
    os.makedirs(path, exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    full = os.path.join(path, name)
    if compress:
        with gzip.open(full, "wb") as f:
            f.write(data)
    else:
        with open(full, "wb") as f:
            f.write(data)


def test_landing_round_trip(spark, tmp_path):
    # Made-up product lines, long enough that a plain file spans several splits.
    lines_a = [f'{{"asin":"A{i}","title":"Item {i} ' + "x" * (i % 50) + '","price":1.5}' for i in range(400)]
    lines_b = ['{"asin":"B1","price":2}', "{'asin':'bad'}", '[{"asin":"B2"},{"asin":"B3"}]']
    root = str(tmp_path / "landing")
    _write(root, "products", "2024-01-01", "part-0.json.gz", lines_a, True)
    _write(root, "products", "2024-02-01", "part-0.json", lines_a, False)
    _write(root, "products", "2024-02-01", "part-1.json.gz", lines_b, True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_landing_files(spark, root, "products")
        got = sorted((r.file_path, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted([("landing/products/load_date=2024-01-01/part-0.json.gz", i + 1, line)
                   for i, line in enumerate(lines_a)]
                  + [("landing/products/load_date=2024-02-01/part-0.json", i + 1, line)
                     for i, line in enumerate(lines_a)]
                  + [("landing/products/load_date=2024-02-01/part-1.json.gz", i + 1, line)
                     for i, line in enumerate(lines_b)])
    assert got == want
    wh = Warehouse(spark, "unused", product_lines=read_landing_files(spark, root, "products"),
                   review_lines=read_landing_files(spark, root, "products").limit(0))
    statuses = sorted((r.status, r.item) for r in wh.product_records
                      .where("file_path like '%part-1%'").collect())
    assert statuses == [("invalid", None), ("valid", 0), ("valid", 0), ("valid", 1)]
