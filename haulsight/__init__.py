"""Haulsight: analyse incident risk factors in haulage trip data with Spark."""

__version__ = "0.1.0"
