"""What the Python workers of the executors need: this package, and memory that one job leaves to the next."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame

_shipped: set[str] = set()

#: What tasks of the running job keep in this worker process for later tasks of the same job.
kept: dict = {}
_JOB = "job"


def start_task(job: str) -> None:
    """Free what another job kept: workers outlive jobs, and its memory would add to that of this one."""
    if kept.get(_JOB) != job:
        kept.clear()
        kept[_JOB] = job


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)``, with this package sent to the workers beforehand.

    The package is sent once per application, as ``--py-files`` would. What ``function`` puts
    into ``kept`` stays in a worker until the tasks of another call start there.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(), f"{os.path.basename(package)}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(package)))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    job = uuid.uuid4().hex

    def run(batches):
        start_task(job)
        yield from function(batches)

    return df.mapInArrow(run, schema)
