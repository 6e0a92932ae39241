"""Feature estimators and transformers, usable as stages of a ``pyspark.ml.Pipeline``."""
