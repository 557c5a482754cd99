"""Writers for published datasets, with atomic replacement through a manifest.

Every run writes each dataset into a new folder of its own; Spark's commit
protocol makes a folder visible only once all its files are complete.  After
all datasets of a run are written, one record per dataset is appended to a
manifest table, and readers resolve a dataset to its latest recorded folder.
A rerun therefore replaces the published datasets in one step, and nothing
written earlier is deleted or overwritten in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.session import run_id

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "dataset string, run_id string, path string, documents bigint, written_at timestamp"


@dataclass(frozen=True)
class Written:
    dataset: str
    path: str
    documents: int


def write_json_lines(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """JSON Lines sorted by ``sort_by``; null fields and non-ASCII text are kept, dates are ISO."""
    (df.orderBy(*sort_by).write.mode("errorifexists")
     .option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def write_csv_table(df: DataFrame, path: str, header: list[str]) -> None:
    """A CSV table with a header line; null becomes an empty field."""
    renamed = df.toDF(*header)
    (renamed.write.mode("errorifexists").option("header", "true")
     .option("nullValue", "").option("emptyValue", "").csv(path))


def publish(spark: SparkSession, root: str, datasets: dict[str, tuple[DataFrame, list[str], str]]
            ) -> list[Written]:
    """Write each ``name -> (documents, sort columns, schema)`` and record the run.

    Returns what was written, with document counts.
    """
    run = run_id()
    written: list[Written] = []
    for name, (df, sort_by, schema) in datasets.items():
        path = f"{root}/{name}/{run}"
        # Sorting samples its input first; finished documents are stored so that they are made once.
        df.write.mode("errorifexists").parquet(f"{root}/unsorted/{name}/{run}")
        finished = spark.read.schema(df.schema).parquet(f"{root}/unsorted/{name}/{run}")
        write_json_lines(finished, path, sort_by)
        written.append(Written(name, path, finished.count()))
    records = spark.createDataFrame(
        [(w.dataset, run, w.path, w.documents) for w in written],
        "dataset string, run_id string, path string, documents bigint",
    ).withColumn("written_at", F.current_timestamp())
    # One file, so that a reader sees either the whole run or none of it.
    records.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return written


def latest_path(spark: SparkSession, root: str, dataset: str) -> str | None:
    """The folder of the latest recorded run of a dataset, or None."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    row = (manifest.filter(F.col("dataset") == dataset)
           .orderBy(F.col("run_id").desc()).select("path").first())
    return row[0] if row else None
