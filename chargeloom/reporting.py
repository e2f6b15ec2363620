"""Job metrics reporting through the ``chargeloom`` logger."""

import logging
from collections.abc import Mapping
from typing import Any

LOGGER = logging.getLogger("chargeloom")


def log_metrics(title: str, metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Log a job's metrics on one line and return them as a dict."""
    LOGGER.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return dict(metrics)
