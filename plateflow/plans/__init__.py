"""Query plans: pure functions from DataFrames to the DataFrame a report needs.

Each plan module also holds, beside each function, a DuckDB SQL statement
(``<NAME>_SQL``) that states the same result over tables registered under
their source names.  Tests compare the two.
"""
