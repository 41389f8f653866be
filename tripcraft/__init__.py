"""tripcraft: ride-hailing trip analytics on Spark.

``tripcraft.jobs`` holds one ``(spark, data_dir)`` entry point per report;
``tripcraft.plans`` holds the DataFrame-to-DataFrame analyses they run.
"""

__version__ = "0.1.0"
