"""The three pipeline stages from pages to the published athlete table, and the jobs built on them.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``out_dir``, which defaults to a new directory in the shared scratch space.
"""
