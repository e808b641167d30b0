"""farebox: monthly trip-record batches on Apache Spark.

Raw export files land in Bronze with lineage, are cleaned into Silver with a
quarantine of rejected rows, loaded into a star schema period by period, and
checked, reported on and clustered, all as DataFrame plans.
"""
