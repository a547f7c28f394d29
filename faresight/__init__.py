"""faresight: yellow-taxi trip ingest, analytics and tip modelling on Spark."""

__version__ = "0.1.0"
