"""Code tables of the monitoring model and a helper to decode them in Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event severity / trigger priority 0..5, as labels on the problem board.
SEVERITY_LABELS = {0: "NotClassified", 1: "Information", 2: "Warning", 3: "Average",
                   4: "High", 5: "Disaster"}

# Trigger priority 0..5 as spelled by the configuration export report.
PRIORITY_EXPORT_LABELS = {0: "Not classified", 1: "Information", 2: "Warning", 3: "Average",
                          4: "High", 5: "Disaster"}

# Trigger status in the configuration export report.
TRIGGER_STATUS_LABELS = {0: "Enable", 1: "Disabled"}

# Host status in the coverage audit.
HOST_STATUS_LABELS = {0: "monitored", 1: "unmonitored"}

# Interface availability in the coverage audit.
AVAILABILITY_LABELS = {0: "0-default", 1: "1-available", 2: "2-unavailable"}

# Default port per interface type on onboarding: agent, SNMP, IPMI.
INTERFACE_DEFAULT_PORTS = {1: "10050", 2: "161", 3: "623"}

# Host-group permission levels of user groups.
PERMISSION_DENIED, PERMISSION_READ_ONLY, PERMISSION_READ_WRITE = 0, 2, 3


def decode(col: Column | str, mapping: dict) -> Column:
    """Map code values to labels with a CASE expression; unknown codes give null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label))
    return expr
