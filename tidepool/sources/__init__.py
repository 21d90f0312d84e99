"""Sources and sinks: raw tables, survey CSV, landed CSV text, views and stored tables."""

from tidepool.sources.exports import read_survey_csv
from tidepool.sources.tables import (
    publish_table,
    publish_view,
    raw_union,
    read_source,
    read_state_sources,
    read_table,
    replace_rows,
    table_path,
    union_sources,
    work_dir,
)

__all__ = [
    "publish_table", "publish_view", "raw_union", "read_source", "read_state_sources",
    "read_survey_csv", "read_table", "replace_rows", "table_path", "union_sources",
    "work_dir",
]
