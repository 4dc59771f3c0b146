"""The result type returned by jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("nearwake")


@dataclass(frozen=True)
class Outcome:
    """A job's saved or derived rows and its metrics (``figures``). Logs the metrics on creation."""

    rows: DataFrame
    figures: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.figures:
            log.info("%s", self.figures)
