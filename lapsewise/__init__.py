"""Subscription churn analytics on Spark: from untyped exports to tables, reports and models."""

__version__ = "0.1.0"
