"""Helpers for tasks that read sorted rows as a stream of batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def runs(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[dict[str, np.ndarray]]:
    """Each run of rows with equal keys, whole, as arrays by column name."""
    open_run: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return open_run[0] if len(open_run) == 1 else {c: np.concatenate([r[c] for r in open_run]) for c in open_run[0]}

    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        new = np.zeros(len(batch), bool)
        for k in keys:
            new[1:] |= columns[k][1:] != columns[k][:-1]
        starts = [0, *np.flatnonzero(new), len(batch)]
        for start, end in zip(starts, starts[1:]):
            run = {c: v[start:end] for c, v in columns.items()}
            if open_run and any(open_run[-1][k][-1] != run[k][0] for k in keys):
                yield joined()
                open_run = []
            open_run.append(run)
    if open_run:
        yield joined()
