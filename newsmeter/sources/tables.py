"""Explicit schemas of every table the jobs read or write, and readers.

Each table is one Parquet dataset under a folder, named after the table.
Reading with the declared schema means a job never depends on schema
inference, and a table missing from a folder reads as an empty DataFrame of
the right shape, so a first run against an empty warehouse needs no setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, NTZ, D, L, B = (T.StringType(), T.TimestampType(), T.TimestampNTZType(),
                       T.DateType(), T.LongType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "entity_types": _schema(("entity_type_id", S), ("entity_type_name", S)),
    "news_sources": _schema(("news_src_id", S), ("news_src_name", S)),
    "rss_feeds": _schema(("feed_url", S), ("news_src", S), ("poll_cron", S)),
    "synonym_rules": _schema(("synonim_entity_nm", S), ("entity_nm", S), ("load_time", NTZ)),
    "exclusion_rules": _schema(("entity_name", S), ("load_time", NTZ), ("entity_type_id", S)),
    "name_forms": _schema(("form", S), ("normal", S), ("entity_type", S)),
    "rss_snapshots": _schema(("file_name", S), ("body", B), ("modified_at", TS)),
    "late_snapshots": _schema(("file_name", S), ("body", B), ("modified_at", TS)),
    "stg_news": _schema(("news_datetime", TS), ("news_src", S), ("news_uid", S),
                        ("entity_nm", S), ("entity_type", S), ("load_date", NTZ)),
    "news": _schema(("news_id", L), ("news_date", D), ("load_time", NTZ),
                    ("news_src_id", S), ("news_external_uid", S)),
    "entity": _schema(("entity_id", L), ("entity_name", S), ("load_time", NTZ),
                      ("entity_type_id", S)),
    "news_x_entity": _schema(("news_id", L), ("entity_id", L), ("load_time", NTZ)),
    "dm_mentions": _schema(("entity_id", L), ("news_date", D), ("news_src_id", S),
                           ("mention_qnt", L), ("load_time", NTZ), ("entity_type_id", S)),
    "dm_mentions_stat": _schema(("actual_date", D), ("news_src_id", S), ("entity_type_id", S),
                                ("entity_id", L), ("daily_rank", L), ("daily_qnt", L),
                                ("weekly_rank", L), ("weekly_qnt", L), ("monthly_rank", L),
                                ("monthly_qnt", L), ("load_time", NTZ)),
}

# The three entity types and six feed sources the application ships with.
SEED_ENTITY_TYPES = [("ORG", "Организация"), ("PER", "Персона"), ("LOC", "Локация")]
SEED_NEWS_SOURCES = [
    ("EHO", "Эхо Москвы"), ("RBK", "РБК"), ("RIA", "РИА Новости"),
    ("YEC", "Яндекс.Экономика"), ("YPL", "Яндекс.Политика"), ("LNT", "Лента.ру"),
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark would find the path; without a scheme it lies in the default file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target))


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Columns are selected in declared order, so extra columns in the files are
    pruned at the scan.  A missing table reads as empty.
    """
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    if not _exists(spark, path):
        return empty(spark, name)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def seed_lookups(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The shipped entity types and news sources as DataFrames."""
    types = spark.createDataFrame(SEED_ENTITY_TYPES, SCHEMAS["entity_types"])
    sources = spark.createDataFrame(SEED_NEWS_SOURCES, SCHEMAS["news_sources"])
    return types, sources


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
