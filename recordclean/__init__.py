"""recordclean: PySpark operators that turn messy personnel extracts into clean tables.

The package reads raw employee records (CSV files, CSV bodies held in a table, or any
DataFrame of strings), keeps one record per raw id, validates rows against ordered
rules, quarantines failures with their reason and original record, normalises names,
emails, money and dates, derives age, tenure and pay bands, checks table constraints,
writes snapshots, appends and merges, and reports on the result.

Everything is expressed with Spark's built-in column functions so that plans stay
inside whole-stage code generation; no operator gathers rows on the driver.
"""

from recordclean.plans.pipeline import CleanResult, clean_employees

__all__ = ["CleanResult", "clean_employees"]
