"""PySpark batch and streaming jobs for following up patients who miss a visit."""

from careloop.config import Program
from careloop.sources.store import Store
from careloop.sources.tracker import Tracker

__all__ = ["Program", "Store", "Tracker"]
