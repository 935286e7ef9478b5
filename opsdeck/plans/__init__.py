"""Jobs: operators wired to the stored tables of a root folder, ``job(spark, root)``."""
