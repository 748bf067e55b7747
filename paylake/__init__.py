"""paylake: PySpark analytics for a mobile-payments wallet.

``paylake.sources`` reads and stores tables, ``paylake.functions`` holds the
column rules (cleaning, money rounding, JSON-kind checks), ``paylake.operators``
the reusable DataFrame operators, ``paylake.plans`` the batch jobs and
``paylake.streaming`` the Structured Streaming jobs.  Every job is a function
``(spark, data_dir, ...) -> DataFrame``.
"""
