"""Country-year economic panels on Spark: ingest, clean, engineer features and forecast."""

__version__ = "0.1.0"
