"""Trip duration models. All trip scans run in Spark; only fitted parameters are collected."""
