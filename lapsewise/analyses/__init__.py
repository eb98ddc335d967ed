"""Drill-down analyses of the headline KPIs: churn segments, timing and revenue impact."""
