"""Entry point for ``python -m riskloom.llm`` and for ``spark-submit``."""

from pyspark.sql import SparkSession

from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs.__name__])
    SparkSession.active().stop()
