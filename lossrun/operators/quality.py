"""Generic data tests: each returns the violating rows, so an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a NULL in ``column``."""
    return df.where(F.col(column).isNull())


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value combinations of ``columns`` held by more than one row, with their row count.

    A NULL is a value of its own here, as in GROUP BY.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows failing ``check_not_null``."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("failures"))


def unique_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the number of combinations failing ``check_unique_combination``."""
    return check_unique_combination(df, columns).agg(F.count(F.lit(1)).alias("failures"))


def summarize(tests: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row failure counts into ``test, failures, passed``."""
    parts = [
        counts.select(F.lit(name).alias("test"), F.col("failures").cast("long").alias("failures"))
        for name, counts in tests
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def mart_tests(exhibit1: DataFrame, exhibit2: DataFrame, names=("fct_freq_by_attributes", "fct_freq_lr_by_accqtr")) -> DataFrame:
    """The declared tests of the two marts: keys not null, and one row per term and quarter.

    Each mart is read once: the rows of every key are counted, and all tests add up these counts.
    """
    e1, e2 = names
    missing = lambda key: F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))
    terms = exhibit1.groupBy("pol_pk").agg(F.count(F.lit(1)).alias("n")).agg(missing("pol_pk").alias(f"not_null_{e1}_pol_pk"))
    cells = exhibit2.groupBy("pol_pk", "yyyyqt").agg(F.count(F.lit(1)).alias("n")).agg(
        missing("pol_pk").alias(f"not_null_{e2}_pol_pk"),
        missing("yyyyqt").alias(f"not_null_{e2}_yyyyqt"),
        F.count_if(F.col("n") > 1).alias(f"unique_combination_{e2}_pol_pk_yyyyqt"),
    )
    rows = lambda counts: counts.select(F.inline(F.array(*(F.struct(F.lit(c).alias("test"), F.col(c).alias("failures")) for c in counts.columns))))
    return rows(terms).union(rows(cells)).withColumn("passed", F.col("failures") == 0)


def source_key_tests(pol_vehicle: DataFrame, pol_vehicleraw: DataFrame, pol_cvg: DataFrame, t_loss_reserve: DataFrame) -> DataFrame:
    """The same generic tests on the keys of the raw sources."""
    return summarize(
        [
            ("not_null_pol_vehicle_pol_pk", not_null_failures(pol_vehicle, "pol_pk")),
            ("unique_pol_vehicle_veh_unit_pk", unique_failures(pol_vehicle, ["veh_unit_pk"])),
            ("unique_pol_vehicleraw_veh_unit_pk", unique_failures(pol_vehicleraw, ["veh_unit_pk"])),
            ("not_null_t_loss_reserve_pol_num", not_null_failures(t_loss_reserve, "pol_num")),
            ("unique_combination_pol_cvg_veh_unit_pk_cvg_cd", unique_failures(pol_cvg, ["veh_unit_pk", "cvg_cd"])),
        ]
    )
