"""Audit, split, featurise, classify and explain flight delays with Spark."""

from tripwise.config import Config

__all__ = ["Config"]
__version__ = "0.1.0"
