"""careerscope: college return-on-tuition and labour-market analytics on Spark.

The package cleans four feeds (job adverts, college cost and outcome records,
layoff notices and ten-year employment projections), loads them into Parquet
tables with keyed upserts, change history and data-quality checks, and derives
salary, demand and hiring reports plus a mart of return on tuition and outlook
for every college and occupation group.

Layout:

* ``functions``  Column -> Column expressions (text, numbers, dates, places, money).
* ``sources``    table schemas, table readers, landed-page parsers and writers.
* ``operators``  reusable DataFrame operators: deduplication, lookups, merges,
                 history, quality checks, connected components, sketches.
* ``plans``      the jobs themselves: feeds, loads, staged models, the mart and reports.
* ``streaming``  incremental loads and streaming aggregates over landed files.
"""

OTHER_GROUP = "Other / Unmapped"
