"""A Spark-native data lake for seismic events and economic indicators.

Batch and streaming jobs turn raw JSON snapshots (bronze) into star schemas (silver) and data marts
(gold).

* ``functions``: column expressions.
* ``operators``: domain-agnostic DataFrame transformations.
* ``sources``: lake readers and writers.
* ``plans``: batch jobs and reports.
* ``streaming``: jobs that update tables incrementally as records arrive.
"""

from stratalake.session import build_session
from stratalake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
