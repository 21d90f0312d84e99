"""Column expressions: flags, recodes, bands, effort corrections, rounding and exact means."""

from tidepool.functions.expressions import (
    band,
    clean_name,
    density,
    exact_mean,
    exact_mean_from_parts,
    extrapolate,
    hill_1d,
    in_group,
    is_presence,
    is_subsampled,
    mean_parts,
    normalize_name,
    pielou,
    recode,
    round_half_away,
)

__all__ = [
    "band", "clean_name", "density", "exact_mean", "exact_mean_from_parts", "extrapolate",
    "hill_1d", "in_group", "is_presence", "is_subsampled", "mean_parts", "normalize_name",
    "pielou", "recode", "round_half_away",
]
