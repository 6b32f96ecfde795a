"""DataFrame transformations that make up the price pipeline, processing all products in a single query plan.

manifest -> bars -> chains -> rolls -> series -> resample -> ema -> panels -> reports
"""
