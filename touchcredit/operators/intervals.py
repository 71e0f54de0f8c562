"""How certain a channel's credit is: intervals over resampled users.

A resample draws as many users as there are, with replacement. A channel's credit in a
resample depends only on how often each amount of credit is drawn, so users are first
counted by amount, and resamples are drawn from these counts. Their cost doesn't grow
with the number of users.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2_000
# Up to this many users of a channel, amounts are told apart exactly; beyond, amounts
# within a thousandth of each other are drawn as one, at their mean.
EXACT_USERS = 20_000
LOW, HIGH = 0.025, 0.975
_CELLS = 2_000_000


def resampled_totals(users: np.ndarray, amounts: np.ndarray, of: int, resamples: int, seed: int) -> np.ndarray:
    """Sorted totals over resamples of ``of`` users, ``users[i]`` of whom have ``amounts[i]``."""
    random = np.random.default_rng(seed)
    shares = np.append(users, of - users.sum()) / of
    step = max(1, _CELLS // len(shares))
    draws = [(random.multinomial(of, shares, min(step, resamples - at))[:, :-1] * amounts).sum(1) for at in range(0, resamples, step)]
    return np.sort(np.concatenate(draws))


def credit_intervals(credit: DataFrame, of: int, resamples: int = RESAMPLES) -> DataFrame:
    """``channels, shapley_value, low, high`` from one row per user and channel.

    ``of`` counts all users, those without credit included. ``low`` and ``high`` are the
    2.5% and 97.5% quantiles of a channel's credit over resamples, the same in each run.
    """
    amount = F.col("shapley_value")
    sizes = credit.groupBy("channels").agg(F.count("*").alias("_users"))
    near = F.when(F.col("_users") > EXACT_USERS, F.round(F.log(amount) * 1000)).otherwise(F.round(amount, 12))
    counted = credit.join(sizes, "channels").groupBy("channels", near.alias("_near")).agg(F.count("*").alias("users"), F.sum(amount).alias("total"))

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_near")
        channel = rows.channels.iloc[0]
        users, total = rows.users.to_numpy(), rows.total.to_numpy()
        totals = resampled_totals(users, total / users, of, resamples, zlib.crc32(channel.encode()))
        low, high = (totals[int(q * (resamples - 1))] for q in (LOW, HIGH))
        return pd.DataFrame({"channels": [channel], "shapley_value": [total.sum()], "low": [low], "high": [high]})

    return counted.groupBy("channels").applyInPandas(interval, "channels string, shapley_value double, low double, high double")
