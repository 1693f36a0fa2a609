"""Weekly disease-surveillance and weather time series on Spark.

Load messy case and weather inputs, normalize names, dates and numbers, roll
observations up to weeks, merge late revisions in batch or as a stream, build
lag, moving-average and seasonal features, forecast and backtest, and compute
dashboard indicators — for any number of municipalities in one Spark plan.
"""
