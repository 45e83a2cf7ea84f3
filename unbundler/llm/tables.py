"""Reading the corpus tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import unbundler
from unbundler.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, for example ``documents``, from ``<folder>/<name>.parquet``."""
    let_workers_import(spark)
    return spark.read.parquet(table_path(folder, name))


def let_workers_import(spark: SparkSession) -> None:
    """Put this package on the path of Python workers, for a checkout that was never installed."""
    root = str(Path(unbundler.__file__).resolve().parent.parent)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def tokenizer_file(name: str) -> str:
    """The text of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
