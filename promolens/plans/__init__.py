"""End-to-end jobs.  Functions named after a report take ``(spark, root)``,
where ``root`` holds one Parquet dataset per warehouse table, and return a
DataFrame; the others compose DataFrames."""
