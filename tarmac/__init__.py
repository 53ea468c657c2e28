"""tarmac: Spark-native profiling, featurisation and modelling of monthly arrival panels.

A row of the panel is one carrier at one airport in one month. The library turns the raw
monthly release files into a cleaned, featured panel; profiles and reports on it; splits it
by year; and fits and compares delay-rate regressors, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
