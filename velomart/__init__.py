"""velomart: Spark jobs for bike-share station-availability feeds.

``plans`` holds the jobs (each a function of the session and a folder of tables),
``streaming`` the long-running streams, ``operators`` and ``functions`` the DataFrame
and column building blocks, ``sources`` and ``sinks`` the readers and writers.
"""
