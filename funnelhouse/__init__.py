"""Funnelhouse: a daily advertising and payment KPI mart on PySpark."""

__version__ = "0.1.0"
