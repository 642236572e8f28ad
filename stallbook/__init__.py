"""PySpark order analytics for a multi-seller marketplace, built on Bronze, Silver and Gold layers."""

__version__ = "0.1.0"
