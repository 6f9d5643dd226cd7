"""churnkit: customer-retention analytics on e-commerce event logs, built on Spark DataFrames."""

from churnkit.config import ClvParams, ModelParams, Scenario
from churnkit.plans.model import ChurnModel
from churnkit.sources.events import load_events, read_events_csv, read_events_parquet

__all__ = [
    "ChurnModel",
    "ClvParams",
    "ModelParams",
    "Scenario",
    "load_events",
    "read_events_csv",
    "read_events_parquet",
]
