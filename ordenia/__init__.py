"""ordenia: synchronise, search, list and snapshot business tables with Spark.

Every public function takes and returns DataFrames (or writes them), so
Catalyst plans the whole job; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
