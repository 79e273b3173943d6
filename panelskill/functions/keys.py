"""District key harmonisation.

Five sources spell districts differently.  Forecasts and the climate panel use
``fcode`` = ``PROVINCE_DISTRICT_TYPE`` (sometimes with an ``ED_`` prefix); the
history table has separate province and district names; boundaries have
title-case names and a unit type; cluster labels use raw keys, some of which
repeat the province after the district.  The shared, type-less key is
``fcode0``.  Every rule below is a literal, case-sensitive text replacement
applied to every occurrence, in the order given; order matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix some forecast batches and panel rows put in front of the district key.
FORECAST_PREFIX = "ED_"

# The province spelled CA_MAU in forecasts, panel and clusters is CAM_MAU in
# history and boundaries.
CA_MAU_RESPELL = ("CA_MAU", "CAM_MAU")

# Unit-type suffixes dropped to form the type-less key fcode0, in this order.
TYPE_SUFFIXES = ("_DISTRICT", "_CITY", "_URBAN", "_TOWN")

# Extra rewrites for cluster keys, after the respelling and suffix removal:
# district names that carry their province again at the end.
CLUSTER_REWRITES = (
    ("THANH_BEN_TRE", "THANH"),
    ("TIEN_GIANG_CHAU_THANH_TIEN_GIANG", "TIEN_GIANG_CHAU_THANH"),
    ("HAU_GIANG_CHAU_THANH_HAU_GIANG", "HAU_GIANG_CHAU_THANH"),
    ("TRA_VINH_CHAU_THANH_TRA_VINH", "TRA_VINH_CHAU_THANH"),
    ("LONG_AN_CHAU_THANH_LONG_AN", "LONG_AN_CHAU_THANH"),
    ("AN_GIANG_CHAU_THANH_AN_GIANG", "AN_GIANG_CHAU_THANH"),
    ("AN_GIANG_PHU_TAN_AN_GIANG", "AN_GIANG_PHU_TAN"),
    ("CAM_MAU_PHU_TAN_CAM_MAU", "CAM_MAU_PHU_TAN"),
    ("DONG_THAP_CHAU_THANH_DONG_THAP", "DONG_THAP_CHAU_THANH"),
)

# Boundary keys: a city whose name already ends in "City" would read CITY_CITY.
BOUNDARY_CITY_FIX = ("CITY_CITY", "CITY")

# Boundaries spell the province CAM_; the panel and forecasts spell it CA_.
BOUNDARY_PANEL_RESPELL = ("CAM_", "CA_")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_chain(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, each to every occurrence."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def district_key(fcode: Column | str) -> Column:
    """Forecast / panel key with every ``ED_`` removed, wherever it occurs."""
    return replace_chain(fcode, [(FORECAST_PREFIX, "")])


def typeless_key(fcode_map: Column | str) -> Column:
    """Drop the unit-type suffixes: the shared key fcode0."""
    return replace_chain(fcode_map, [(s, "") for s in TYPE_SUFFIXES])


def scorecard_keys(fcode: Column | str) -> tuple[Column, Column]:
    """(fcode_map, fcode0) of a cleaned forecast key."""
    fcode_map = replace_chain(fcode, [CA_MAU_RESPELL])
    return fcode_map, typeless_key(fcode_map)


def cluster_key(district: Column | str) -> Column:
    """fcode0 of a raw cluster-table district name."""
    rules = [CA_MAU_RESPELL, *[(s, "") for s in TYPE_SUFFIXES], *CLUSTER_REWRITES]
    return replace_chain(district, rules)


def _na(c: Column | str) -> Column:
    # A missing part is written as the text NA, as a paste of values would.
    return F.coalesce(_col(c), F.lit("NA"))


def history_key(province: Column | str, district: Column | str) -> Column:
    """fcode0 of a history row: province, a space, district; spaces become '_'."""
    return F.replace(F.concat(_na(province), F.lit(" "), _na(district)), F.lit(" "), F.lit("_"))


def boundary_map_key(name_en: Column | str, varname: Column | str, engtype: Column | str) -> Column:
    """Scorecard spelling of a boundary unit (fcode_map)."""
    joined = F.concat_ws("_", _na(name_en), _na(varname), _na(engtype))
    return replace_chain(F.replace(F.upper(joined), F.lit(" "), F.lit("_")), [BOUNDARY_CITY_FIX])


def boundary_panel_key(fcode_map: Column | str) -> Column:
    """Panel spelling of a boundary unit (fcode)."""
    return replace_chain(fcode_map, [BOUNDARY_PANEL_RESPELL])
