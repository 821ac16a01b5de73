"""factorlake: equity factor analytics on Spark.

Turns landed vendor responses (fundamentals and daily candles), index levels and
Treasury bill rates into clean stored tables, forms size and value portfolios,
derives market, size (SMB) and value (HML) factor returns, fits a three-factor
regression for every stock and ranks the fits into a budgeted share allocation.

Every step is a function from DataFrames to a DataFrame over long
``(symbol, date)`` tables, built from Spark's own expressions so that the work
is partitioned by security and date and grows with the data, not the driver.
"""

__version__ = "0.1.0"
