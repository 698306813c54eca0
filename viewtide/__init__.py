"""Video catalog and counter history on Spark: validated loads, a star schema and reports."""

__version__ = "0.1.0"
