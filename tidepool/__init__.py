"""tidepool: kelp-forest transect survey analytics on Spark.

The package turns raw diver transect observations into two reporting marts
(Giant Kelp density per California site-year, and algal community diversity
per site) plus audits, data-quality reports and landing-zone ingestion.

Layers:

* ``tidepool.functions``  -- Column expressions (flags, recodes, rounding, exact means).
* ``tidepool.sources``    -- readers and writers: raw tables, landed CSV text, stored marts.
* ``tidepool.operators``  -- DataFrame -> DataFrame building blocks, parameterised by column.
* ``tidepool.plans``      -- the named jobs, each a function of (spark, data_dir).
* ``tidepool.streaming``  -- Structured Streaming ingestion and mart refresh.
"""

from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA, SurveyProtocol, DEFAULT_PROTOCOL

__all__ = ["RAW_COLUMNS", "RAW_SCHEMA", "SurveyProtocol", "DEFAULT_PROTOCOL"]
