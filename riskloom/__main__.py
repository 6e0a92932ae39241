"""Entry point for ``python -m riskloom`` and for ``spark-submit``."""

from pyspark.sql import SparkSession

from riskloom.cli import main

if __name__ == "__main__":
    main()
    SparkSession.active().stop()
