"""Job entry points, bound to the tables in a data directory.

A plan is a function ``(spark, data_dir) -> DataFrame``; other options are keyword arguments with
defaults. A streaming plan replays the stored topics into a new directory under
``spark.checkpoint.dir``, or into ``work_dir``, where it resumes from any previous run.
"""
