"""The named jobs. Each public job is a function ``(spark, tables_dir, ...)``
returning a DataFrame; jobs with side effects write their tables first."""
