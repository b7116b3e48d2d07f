"""Python workers outlive jobs, so what one job keeps in them must not add to the memory of the next."""

from __future__ import annotations

import pyarrow as pa

from tidewater.llm import workers


def test_a_job_starts_without_what_another_kept(spark):
    rows = spark.range(0, 40, 1, 4)

    def fill(batches):
        for batch in batches:
            workers.kept["vocabulary"] = "large"
            yield pa.RecordBatch.from_pydict({"found": ["vocabulary" in workers.kept] * len(batch)})

    def look(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"found": ["vocabulary" in workers.kept] * len(batch)})

    assert {r.found for r in workers.map_batches(rows, fill, "found boolean").collect()} == {True}
    assert {r.found for r in workers.map_batches(rows, look, "found boolean").collect()} == {False}
