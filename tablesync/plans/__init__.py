"""Whole jobs and reports.  Each public job takes ``(spark, dataset_dir)``: it
reads the tables of the dataset folder and returns a DataFrame.  Jobs that
write keep their tables under the session's checkpoint folder."""
