"""Retail sales analytics as Spark jobs.

``functions``  column expressions for exact money arithmetic, dates and times, and segmentation rules
``operators``  analyses as DataFrame transformations, and their shared helpers
``models``     learned segmentation, forecasting, recommendations and anomaly scoring
``sources``    reading, validating, storing and exporting sales
``plans``      batch jobs that combine the above and store their results
``streaming``  jobs that incrementally update stored tables as data arrives
``queries``    every analysis and job as a function that takes a SparkSession and a data directory
"""

__version__ = "0.1.0"
