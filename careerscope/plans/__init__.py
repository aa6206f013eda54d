"""The jobs: feeds, loads, staged models, the mart and the reports.

Each module holds DataFrame -> DataFrame functions and, for each job, a runner
taking ``(spark, folder)`` that reads the tables of ``folder`` by name.
"""
