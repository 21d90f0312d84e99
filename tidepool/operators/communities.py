"""Every species at once: effort-corrected counts, presence and absence, community measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import clean_name, extrapolate, recode
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol

SPECIES_VISIT_KEYS = ["state", "site_name", "latitude", "longitude", "survey_year", "survey_date",
                      "transect_number", "depth_ft", "species"]
SITE_YEAR = ["state", "site_name", "survey_year"]
VISIT = [*SITE_YEAR, "survey_date", "transect_number"]


def species_density(raw: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Effort-corrected count and stipes of every species on each transect visit.

    ``raw`` holds raw rows with a state. Each row is scaled by its own distance; a row
    without a value or a distance adds nothing, and a sum to which no row adds is NULL.
    """
    full = protocol.full_transect_m
    rows = raw.select(
        "state", F.col("Site").alias("site_name"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), F.col("Year").alias("survey_year"),
        F.col("Date").cast("date").alias("survey_date"), F.col("Transect").alias("transect_number"),
        F.col("Depth_ft").alias("depth_ft"), recode(clean_name("Classcode"), protocol.recodes).alias("species"),
        "Amount", "Distance", extrapolate("Amount", "Distance", full, "null").alias("count_30m"),
        extrapolate("Stipes", "Distance", full, "null").alias("stipes_30m"))
    # Gathered by visit first: few rows share all keys, so summing them before would only fill each task's memory.
    return rows.repartition(*VISIT).groupBy(*SPECIES_VISIT_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("Amount").alias("raw_count"),
        F.sum("count_30m").alias("count_per_30m"), F.sum("stipes_30m").alias("stipes_per_30m"),
        F.max("Distance").alias("distance_surveyed_m"))


def species_site_years(visits: DataFrame, sites: DataFrame, absence_start: int) -> DataFrame:
    """Presence and inferred absence of every species per site and year.

    ``visits`` is the result of :func:`species_density`, ``sites`` has coordinates by state and
    site name. A species is absent from a site-year since ``absence_start`` if it was
    found in that state since then, but not there. Absences are what a site-year's species
    leave of its state's list, so pairs of site and species exist only where they are rows
    of the result.
    """
    found = F.col("raw_count") > F.lit(0)
    # Depths and coordinates merged: one row per visit and species.
    by_visit = visits.groupBy(*VISIT, "species").agg(
        F.coalesce(F.bool_or(found), F.lit(False)).alias("found"),
        F.sum(F.when(found, F.col("raw_count"))).alias("raw"),
        F.sum(F.when(found, F.col("count_per_30m"))).alias("count"),
        F.sum(F.when(found, F.col("stipes_per_30m"))).alias("stipes"))
    presence = by_visit.where(F.col("found") & F.col("species").isNotNull()).groupBy(*SITE_YEAR, "species").agg(
        F.count(F.lit(1)).alias("visits_present"), F.sum("raw").alias("total_count"),
        F.sum("count").alias("total_per_30m"), F.sum("stipes").alias("total_stipes_per_30m"),
        F.count("count").alias("counted"))
    measures = F.struct("species", "visits_present", "total_count", "total_per_30m", "total_stipes_per_30m",
                        F.try_divide("total_per_30m", "counted").alias("mean_per_30m"))
    surveyed = by_visit.select(*VISIT).distinct().groupBy(*SITE_YEAR).agg(F.count(F.lit(1)).alias("visits"))
    # Stacked and grouped rather than joined: NULL names and years stay groups of their own.
    per_site = surveyed.withColumn("m", F.lit(None).cast(_type(presence, measures))).unionByName(
        presence.select(*SITE_YEAR, F.lit(None).cast("bigint").alias("visits"), measures.alias("m"))
    ).groupBy(*SITE_YEAR).agg(F.max("visits").alias("visits_surveyed"), F.collect_list("m").alias("present"))

    in_era = F.col("survey_year") >= F.lit(absence_start)
    lists = presence.where(in_era).groupBy("state").agg(F.collect_set("species").alias("known"))
    missing = F.array_except(F.coalesce("known", F.array().cast("array<string>")), F.col("present.species"))
    zero = lambda s: F.struct(s.alias("species"), *[F.lit(0).cast("bigint").alias(c) for c in ("visits_present", "total_count")],
                              *[F.lit(0.0).alias(c) for c in ("total_per_30m", "total_stipes_per_30m", "mean_per_30m")])
    tagged = lambda items, absent: F.transform(items, lambda m: F.struct(m.alias("m"), F.lit(absent).alias("is_absence_record")))
    absent = F.when(in_era, F.transform(missing, zero)).otherwise(F.array().cast(per_site.schema["present"].dataType))
    rows = per_site.join(lists, "state", "left").select(
        *SITE_YEAR, "visits_surveyed", F.explode(F.concat(tagged(F.col("present"), False), tagged(absent, True))).alias("r"))
    return rows.join(sites.select("state", "site_name", "latitude", "longitude"), ["state", "site_name"], "left").select(
        *SITE_YEAR, "r.m.species", "latitude", "longitude", "visits_surveyed", "r.m.visits_present", "r.m.total_count",
        "r.m.total_per_30m", "r.m.total_stipes_per_30m", "r.m.mean_per_30m", "r.is_absence_record")


def _type(df: DataFrame, column: Column):
    return df.select(column).schema[0].dataType


def community_uniqueness(shares: DataFrame, within: str = "state", site: str = "site_name", species: str = "species",
                         share: str = "p") -> DataFrame:
    """How much each site's community adds to the variation between the sites of its group.

    ``shares`` has one row per site and species present. With h the square root of a share and m a
    species' mean h over all sites of the group, a site's ``deviation`` is the sum of
    (h - m)^2 over all species of the group. Each species that the site lacks adds m^2, and all of
    these together are what the site's own species leave of the group's sum of m^2: no
    row is needed for a species that is not there. ``contribution`` is the deviation's part of
    the group's total, NULL when that is 0. NULL sites and species count as one each.
    """
    h = shares.select(within, site, species, F.sqrt(share).alias("h"))
    sites = h.groupBy(within, site).agg(F.count(F.lit(1))).groupBy(within).agg(F.count(F.lit(1)).alias("sites"))
    mean = F.col("total") / F.col("sites")
    # Squares are summed as decimals, so that what is left of a sum is exactly 0 when nothing is.
    means = h.groupBy(within, species).agg(F.sum("h").alias("total")).join(sites, within).select(
        F.col(within).alias("_within"), F.col(species).alias("_species"), mean.alias("m"),
        (mean * mean).cast("decimal(28,24)").alias("m2"))
    squares = means.groupBy(F.col("_within").alias(within)).agg(F.sum("m2").alias("squares"))
    near = h.join(means, (F.col(within) == F.col("_within")) & F.col(species).eqNullSafe(F.col("_species")))
    apart = F.when(F.abs(F.col("h") - F.col("m")) > F.lit(1e-12), F.col("h") - F.col("m")).otherwise(F.lit(0.0))
    own = near.groupBy(within, site).agg(F.sum(apart * apart).alias("own"), F.sum("m2").alias("present"))
    deviations = own.join(squares, within).select(
        within, site, (F.col("own") + (F.col("squares") - F.col("present")).cast("double")).alias("deviation"))
    totals = deviations.groupBy(within).agg(F.sum("deviation").alias("total"))
    return deviations.join(totals, within).select(
        within, site, "deviation", F.try_divide("deviation", "total").alias("contribution"))


def richness_at_effort(raw: DataFrame, effort: int, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Species of each site and year, and the number that ``effort`` of its visits would show on average.

    A visit is a distinct date and transect, both known. Over all sets of e among n visits, a
    species seen on k of them is missed by C(n-k, e) / C(n, e) of the sets, so a site-year needs
    only the number of visits of each species. The quotient is a product of e factors and
    needs no factorials.
    """
    keys = ["state", "Site", "Year"]
    species = recode("Classcode", protocol.recodes)
    known = (F.col("Amount") > F.lit(0)) & ~species.isin(list(protocol.unresolved_taxa))
    seen = raw.where(F.col("Date").isNotNull() & F.col("Transect").isNotNull()).select(
        *keys, "Date", "Transect", F.when(known, species).alias("species")).repartition(*keys, "Date", "Transect").distinct()
    # The visits of a site-year are counted once each, as the rows of a species that is none.
    visits = seen.select(*keys, "Date", "Transect").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))
    of_species = seen.where(F.col("species").isNotNull()).groupBy(*keys, "species").agg(F.count(F.lit(1)).alias("k"))
    both = visits.withColumn("k", F.lit(None).cast("bigint")).unionByName(
        of_species.select(*keys, F.lit(None).cast("bigint").alias("visits"), "k")
    ).groupBy(*keys).agg(F.max("visits").alias("visits"), F.collect_list("k").alias("ks"))
    n = F.col("visits")
    missed = lambda k: F.aggregate(F.sequence(F.lit(0), F.lit(effort - 1)), F.lit(1.0),
                                   lambda p, i: p * F.greatest(n - k - i, F.lit(0)) / (n - i))
    expected = F.aggregate("ks", F.lit(0.0), lambda total, k: total + F.lit(1.0) - missed(k))
    return both.select(
        "state", F.col("Site").alias("site_name"), F.col("Year").alias("survey_year"), "visits",
        F.size("ks").cast("bigint").alias("species_observed"), F.when(n >= F.lit(effort), expected).alias("species_expected"))
