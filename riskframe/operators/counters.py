"""Job report metrics, collected during an existing action with Spark's Observation API."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskframe.functions.sql import array

MAX_WAIT_SECONDS = 60


class Counters:
    """Named counts observed on a DataFrame. Use ``rows`` downstream instead of the original.

    For monitoring only: work that Spark retries after a failure may be counted more than once.
    """

    def __init__(self, df: DataFrame, count_exprs: Mapping[str, str]):
        self._names = list(count_exprs)
        self._observation = Observation()
        metrics = F.expr(f"{array(count_exprs.values())} AS counts")
        self.rows = df.observe(self._observation, metrics)
        self._recount = df.agg(metrics)

    def read(self) -> dict[str, int]:
        """Return the counts from the first action on ``rows``, which must have finished.

        Falls back to a separate aggregation if Spark reports no metrics, either because the action
        completed without scanning the rows or because Spark was too busy to deliver them.
        """
        counts = self._observed() or self._recount.first().counts
        return dict(zip(self._names, counts, strict=True))

    def _observed(self) -> list[int]:
        counts = []

        def fetch_counts() -> None:
            with suppress(Py4JJavaError):
                counts.extend(self._observation.get.get("counts", ()))

        fetch_thread = Thread(target=fetch_counts, daemon=True)
        fetch_thread.start()
        fetch_thread.join(MAX_WAIT_SECONDS)
        return list(counts)
