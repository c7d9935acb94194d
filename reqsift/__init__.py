"""reqsift: attack / benign classification of HTTP request logs on Spark."""
