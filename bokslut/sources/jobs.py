"""Source jobs of (spark, path)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bokslut.session import work_root
from bokslut.sources.ingest import ingest_books


def book_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the raw tables under ``path`` into per-book tables below the shared work folder."""
    out = f"{work_root(spark)}/bokslut-ingest/{os.path.basename(os.path.normpath(path))}"
    return ingest_books(spark, path, out)
