"""DataFrame -> DataFrame operators.  Each takes its inputs as DataFrames
and parameters as plain values, so it composes with ``df.transform``."""
