"""Credit-risk features, labels and scores from payment logs, on Apache Spark."""

__version__ = "0.2.0"
