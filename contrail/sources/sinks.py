"""Report sinks: CSV folders with a header, plain or gzip-compressed.

A sink replaces only its own folder. It refuses a folder that holds what the
report is computed from, since replacing it would delete the input before the
report is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote, urlsplit

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

from contrail.session import checkpoint_dir


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of `path` (scheme and authority included)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString()


def _location(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and decoded path of a qualified URI, for comparing places."""
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, unquote(parts.path).rstrip("/")


_GLOB = re.compile(r"[*?\[{]")


def _fixed_root(path: str) -> str:
    """The folder above the first glob character of `path`, or `path` itself."""
    m = _GLOB.search(path)
    if not m:
        return path
    return path[: m.start()].rsplit("/", 1)[0] or "/"


def refuse_overlap(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Raise ValueError when `target` holds a source or lies inside a source folder.

    Replacing a folder that holds the input deletes the input; writing inside a
    source folder makes the next recursive read take the output for input.
    Compares the source roots (a glob source by its fixed leading folder), so
    the check costs a few calls however many files the sources hold.
    """
    scheme, authority, folder = _location(qualify(spark, target))
    for source in sources:
        s, a, root = _location(qualify(spark, _fixed_root(source)))
        if (s, a) != (scheme, authority):
            continue
        if (root + "/").startswith(folder + "/"):
            raise ValueError(f"refusing to replace {target}: it holds the input {source}")
        if (folder + "/").startswith(root + "/"):
            raise ValueError(f"refusing to write {target}: it lies inside the input {source}")


def write_report(
    df: DataFrame, path: str, sources: Iterable[str], compression: str | None = None, computed: bool = False
) -> str:
    """Write `df` as CSV part files with a header, replacing the folder at `path`.

    The report is computed in full before Spark touches the folder, so a report that
    fails leaves the earlier one as it was. `computed` says that this is done: `df`
    reads a checkpointed or kept summary.

    `sources` are the files or folders that the report is computed from; a path that
    holds one of them or lies inside one is refused. Pass none if that is already
    checked. `compression` is a codec name such as 'gzip'. Text is written without
    surrounding spaces, NULL as an empty field.
    """
    refuse_overlap(df.sparkSession, sources, path)
    if not computed:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    writer = df.write.mode("overwrite").option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report folder back with its declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def run_concurrently(writes: list[Callable[[], object]]) -> None:
    """Run independent writes as concurrent Spark jobs; raise the first error after all end.

    Writes of several small reports from one kept table are mostly job
    start-up; submitting them together lets their tasks share the executors.
    Each thread carries the caller's Spark job properties (job group,
    description), so cancelling the caller's jobs also cancels the writes.
    """
    if len(writes) <= 1:
        for write in writes:
            write()
        return
    errors: list[BaseException] = []

    def guarded(write: Callable[[], object]) -> Callable[[], None]:
        def run() -> None:
            try:
                write()
            except BaseException as e:
                errors.append(e)

        return run

    threads = [InheritableThread(target=guarded(write)) for write in writes]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
