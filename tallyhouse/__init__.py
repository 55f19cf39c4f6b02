"""A retail stock and sales warehouse on PySpark: loads, daily stock, audits, reports and KPIs."""

__version__ = "0.1.0"
