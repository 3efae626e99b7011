"""Column expressions and intermediate tables shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.session import checkpoint_root, work_path

#: A word is a run of characters other than the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting to remove a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Texts are handed to Python in batches of about 4 MB, of which a worker holds several copies at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

#: Folders that ``stored`` wrote in this run, by their unique names.
_written: dict[str, str] = {}


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Spark ``settings`` that hold for the jobs run inside the ``with`` block."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str, settings: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` written once to the shared work folder, with the given Spark settings, and read back.

    Later jobs reread files instead of recomputing, whichever executors are
    lost, and Spark knows the table's true size when it plans a join.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    # Nothing reads this job's shuffle files again once the table is written.
    with applied(spark, {SHUFFLE_CLEANUP: "true", **(settings or {})}):
        df.write.parquet(path)
    _written[path.rsplit("/", 1)[-1]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run and that nothing reads any more."""
    spark = table.sparkSession
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
