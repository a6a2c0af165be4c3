"""tripmart: trip-record analytics on Spark.

Raw monthly taxi and ride-hail trip files become cleaned, zoned and scoped
trips, regional census figures, published summaries, data-quality reports,
analyses, models and streaming jobs, all as Spark DataFrame plans.

Start with `tripmart.plans.study.Study` (every stage as a lazy DataFrame)
or the runnable jobs in `tripmart.plans.*_jobs`, each a function of
(spark, base_dir) returning a DataFrame.
"""
