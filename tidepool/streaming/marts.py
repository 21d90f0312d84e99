"""Incremental mart refresh for streamed raw-table changes.

Both marts are separable by site: every row of the density mart depends only
on the rows of its site name, and every row of the diversity mart only on the
rows of its (site name, state). After a streamed batch, only the sites whose
raw rows changed are recomputed; the other mart rows are carried over, and
the result is stored as a new version of the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import diversity as div_ops
from tidepool.operators.changes import keys_join
from tidepool.operators.occupancy import MART_SCHEMA
from tidepool.plans.density import DensityModels, MART_PARTITION
from tidepool.plans.diversity import DiversityModels
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol
from tidepool.sources.tables import publish_table, read_table, table_exists


class DensityMartRefresh:
    """Keeps the stored density mart at ``location`` in step with the CA table."""

    def __init__(self, location: str, protocol: SurveyProtocol = DEFAULT_PROTOCOL):
        self.location = location
        self.protocol = protocol

    def full(self, ca: DataFrame) -> None:
        mart = DensityModels(ca, self.protocol).site_year_mart
        publish_table(mart, self.location, MART_PARTITION)

    def __call__(self, store, changed: DataFrame) -> None:
        spark = store.spark
        if not table_exists(spark, self.location):
            self.full(store.merged_sources()["CA"])
            return
        changed = changed.where(F.col("state") == F.lit("CA")).select("state", "Site").distinct()
        if changed.isEmpty():
            return
        ca, sites = store.merged_sources(changed)["CA"], changed.select("Site")
        old = read_table(spark, self.location, MART_SCHEMA)
        fresh_rows = keys_join(ca, sites, [("Site", "Site")], "left_semi")
        fresh = DensityModels(fresh_rows, self.protocol).site_year_mart
        kept = keys_join(old, sites, [("site_name", "Site")], "left_anti")
        publish_table(kept.select(*fresh.columns).unionByName(fresh), self.location,
                      MART_PARTITION)


class BiodiversityMartRefresh:
    """Keeps the stored diversity mart of ``year`` at ``location`` up to date.

    A zero distance yields NULL extrapolations here instead of failing, so a
    bad delivery cannot stop the stream.
    """

    def __init__(self, location: str, year: int = 2025,
                 protocol: SurveyProtocol = DEFAULT_PROTOCOL):
        self.location = location
        self.year = year
        self.protocol = protocol

    def _mart(self, sources: dict[str, DataFrame]) -> DataFrame:
        return DiversityModels(sources, self.year, self.protocol, on_zero="null").mart

    def full(self, sources: dict[str, DataFrame]) -> None:
        publish_table(div_ops.order_sites(self._mart(sources)), self.location)

    def __call__(self, store, changed: DataFrame) -> None:
        spark = store.spark
        if not table_exists(spark, self.location):
            self.full(store.merged_sources())
            return
        keys = (changed.where(F.col("Year") == F.lit(self.year))
                       .select(F.col("Site"), F.col("state")).distinct())
        if keys.isEmpty():
            return
        touched = {}
        for state, df in store.merged_sources(keys).items():
            sites = keys.where(F.col("state") == F.lit(state)).select("Site")
            touched[state] = keys_join(df, sites, [("Site", "Site")], "left_semi")
        fresh = self._mart(touched)
        old = read_table(spark, self.location)
        kept = keys_join(old, keys, [("site_name", "Site"), ("state", "state")], "left_anti")
        merged = kept.select(*fresh.columns).unionByName(fresh)
        publish_table(div_ops.order_sites(merged), self.location)
