"""Cut the lineage of intermediate results through the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidepool.sources.tables import work_dir


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written to a fresh Parquet table in the shared folder and read back.

    Later steps then start from files that outlive any executor. ``compression`` names a
    Parquet codec other than the session's.
    """
    folder = f"{work_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
