"""Compare two versions of a mart value by value."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import shuffled
from lossrun.plans import exhibits as X
from lossrun.plans.development import booked_before_valuation
from lossrun.plans.reports import ratio
from lossrun.runtime import stored
from lossrun.sources import Sources, replace_mart

EXHIBIT2_KEYS = ("pol_pk", "yyyyqt")
CENT = 0.005


def _differ(old: Column, new: Column, kind: str, tolerance: float) -> Column:
    if kind in ("double", "float"):
        apart = F.abs(old - new) > tolerance
        return F.coalesce(apart, old.isNull() != new.isNull())
    return ~old.eqNullSafe(new)


def compared_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = CENT) -> DataFrame:
    """Pair the rows of two versions on ``keys``, which must be unique in both, and list what differs.

    Columns: the keys, ``found_in`` (``both``, ``old`` or ``new``) and ``changes``, an array with
    ``column_name``, ``old_value`` and ``new_value`` (as text) of every differing value. A null
    equals only a null, floating-point numbers differ by more than ``tolerance``, and all else
    compares exactly. Columns that only one version has are not compared.
    """
    kinds = dict(new.dtypes)
    columns = [c for c in old.columns if c in kinds and c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*columns).alias(name))
    paired = side(old, "old").join(shuffled(side(new, "new")), list(keys), "full_outer")
    changes = F.array_compact(F.array(*(
        F.when(_differ(F.col(f"old.`{c}`"), F.col(f"new.`{c}`"), kinds[c], tolerance), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.`{c}`").cast("string").alias("old_value"), F.col(f"new.`{c}`").cast("string").alias("new_value")
        )) for c in columns
    )))
    found_in = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "old").otherwise("both")
    return paired.select(*keys, found_in.alias("found_in"), F.when(found_in == "both", changes).alias("changes"))


def comparison_summary(compared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each of ``columns``: rows in both versions or only one, and how many values differ."""
    rows = compared.agg(*(F.count_if(F.col("found_in") == side).alias(f"rows_{name}") for side, name in (("both", "both"), ("old", "old_only"), ("new", "new_only"))))
    differing = compared.select(F.explode("changes.column_name").alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("differing_rows"))
    every = rows.select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"), "*")
    return every.join(differing, "column_name", "left").na.fill(0, ["differing_rows"])


def compare_marts(old: DataFrame, new: DataFrame, keys: Sequence[str], out_dir: str, tolerance: float = CENT) -> DataFrame:
    """The summary of a comparison, whose details are written as two marts of ``out_dir``.

    ``differing_values`` has the keys, column, old and new value of everything that differs;
    ``unpaired_rows`` the keys found in one version only. Both replace those of the last comparison.
    """
    compared = stored(compared_rows(old, new, keys, tolerance), "comparison")
    replace_mart(compared.where("found_in = 'both'").select(*keys, F.inline("changes")), out_dir, "differing_values")
    replace_mart(compared.where("found_in <> 'both'").select(*keys, "found_in"), out_dir, "unpaired_rows")
    return comparison_summary(compared, [c for c in old.columns if c in new.columns and c not in keys])


PREVIOUS_VALUATION = dt.date(2025, 4, 1)


def exhibit_comparison(src: Sources, out_dir: str, previous: dt.date = PREVIOUS_VALUATION, settings: Settings = DEFAULT) -> DataFrame:
    """Compare Exhibit 2 with its version of the ``previous`` valuation date."""
    old = X.exhibit_by_accident_quarter(src, replace(settings, valuation_date=previous))
    return compare_marts(old, X.exhibit_by_accident_quarter(src, settings), EXHIBIT2_KEYS, out_dir)


def valuation_movement(src: Sources, previous: dt.date = PREVIOUS_VALUATION, settings: Settings = DEFAULT) -> DataFrame:
    """Exposure, premium, claims and loss ratio per accident quarter and coverage at two valuation dates.

    Each valuation knows only reserve records booked in months before its own. What a
    quarter lacks at one of the dates is 0; a ratio without premium is null.
    """
    parts = []
    for name, date in (("prior", previous), ("current", settings.valuation_date)):
        then = replace(settings, valuation_date=date)
        known = src.replaced("t_loss_reserve", booked_before_valuation(src.t_loss_reserve, then))
        cells = X.quarter_combined_long(known, then).groupBy("yyyyqt", "cvg").agg(*(F.sum(c).alias(c) for c in ("ee", "ep", "rpt_cnt", "loss")))
        parts.append(cells.withColumn("valuation", F.lit(name)))
    total = lambda name, c: F.coalesce(F.sum(F.when(F.col("valuation") == name, F.col(c))), F.lit(0))
    kinds = {"ee": "decimal(38,4)", "ep": "double", "rpt_cnt": "long", "loss": "double"}
    moved = parts[0].union(parts[1]).groupBy("yyyyqt", "cvg").agg(
        *((F.round(total(name, c), 2) if c == "loss" else total(name, c)).cast(kind).alias(f"{name}_{c}") for c, kind in kinds.items() for name in ("prior", "current"))
    )
    return moved.withColumns({f"{name}_loss_ratio": ratio(f"{name}_loss", f"{name}_ep") for name in ("prior", "current")})
