"""Flight-delay data pipelines and models on Apache Spark."""

__version__ = "0.1.0"
