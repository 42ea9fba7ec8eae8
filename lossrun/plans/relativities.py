"""How claim frequency varies with each rating attribute once the others are allowed for.

A multiplicative model per coverage: a row's expected claims are its exposure times a base
frequency times one relativity for each of its attributes. It is fitted by iterative
proportional fitting, which scales the relativities of one attribute after the other until
every level's expected claims equal its reported ones.

The exhibit is first added up to cells of equal attributes. Their number depends on the
rating plan, not on the number of policies, so one task can fit the cells of a coverage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.plans.exhibits import unpivot_exhibit2

ATTRIBUTES = ("ho_companion", "bi_lmt", "singlemulticar", "pri_tenure", "pri_bi", "max_exp")
NO_CLAIMS = 0.01
"""Claims that the model expects of a level without any, so that relativities to it stay finite."""


def fit_relativities(cells: pd.DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, close: float = 1e-4, most_cycles: int = 20_000) -> pd.DataFrame:
    """Fit the cells of one coverage: ``attribute, level, ee, rpt_cnt, base_frequency, relativity`` of every level.

    The level with the most exposure has relativity 1; ties go to the first in binary order, null
    last. Fitting ends when no level misses its claims by more than the share ``close``.
    """
    exposure, claims = cells["ee"].astype(float).to_numpy(), cells["rpt_cnt"].to_numpy(float)
    codes, levels = zip(*(pd.factorize(cells[a], use_na_sentinel=False) for a in attributes))
    targets = [np.maximum(np.bincount(code, claims), NO_CLAIMS) for code in codes]
    factors = [np.ones(len(level)) for level in levels]
    expected = exposure * (max(claims.sum(), NO_CLAIMS) / exposure.sum())
    for _ in range(most_cycles if claims.any() else 0):
        worst = 0.0
        for code, target, factor in zip(codes, targets, factors):
            scale = target / np.bincount(code, expected)
            worst = max(worst, np.abs(scale - 1).max())
            factor *= scale
            expected = expected * scale[code]
        if worst < close:
            break
    base, rows = (claims.sum() / exposure.sum() if claims.any() else 0.0), []
    for attribute, code, level, factor in zip(attributes, codes, levels, factors):
        totals = cells.groupby(code)[["ee", "rpt_cnt"]].sum()
        names = [None if pd.isna(x) else x for x in level]
        first = min(range(len(names)), key=lambda i: (-totals["ee"][i], names[i] is None, (names[i] or "").encode()))
        base *= factor[first]
        rows += [(attribute, name, totals["ee"][i], totals["rpt_cnt"][i], factor[i] / factor[first]) for i, name in enumerate(names)]
    fitted = pd.DataFrame(rows, columns=["attribute", "level", "ee", "rpt_cnt", "relativity"])
    return fitted.assign(base_frequency=base)


def rating_relativities(exhibit2: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Base frequency and relativities per coverage, attribute and level, over all exhibit rows with exposure."""
    rows = unpivot_exhibit2(exhibit2, keep=attributes).where("ee > 0")
    cells = rows.groupBy("cvg", *attributes).agg(F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("rpt_cnt").cast("long").alias("rpt_cnt"))

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return fit_relativities(cells, attributes).assign(cvg=key[0])[["cvg", "attribute", "level", "ee", "rpt_cnt", "base_frequency", "relativity"]]

    return cells.groupBy("cvg").applyInPandas(fit, "cvg string, attribute string, level string, ee decimal(38,4), rpt_cnt long, base_frequency double, relativity double")
