"""Named jobs over a folder of tables.

Every public function here takes ``(spark, folder)``, reads the tables it
needs from ``folder`` and returns a DataFrame without triggering the final
action, so callers decide whether to show, collect or write the result.
"""
